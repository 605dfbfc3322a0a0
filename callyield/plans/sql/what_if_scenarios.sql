WITH profiles AS (
    SELECT [prospect_id, scenario_id] AS row_id, prospect_id, scenario_id,
        coalesce(s.age, own.age) AS age,
        coalesce(s.job, own.job) AS job,
        coalesce(s.marital, own.marital) AS marital,
        coalesce(s.education, own.education) AS education,
        coalesce(s.credit_default, own.credit_default) AS credit_default,
        coalesce(s.housing, own.housing) AS housing,
        coalesce(s.loan, own.loan) AS loan,
        coalesce(s.contact, own.contact) AS contact,
        coalesce(s.month, own.month) AS month,
        coalesce(s.day_of_week, own.day_of_week) AS day_of_week,
        coalesce(s.duration, own.duration) AS duration,
        coalesce(s.campaign, own.campaign) AS campaign,
        coalesce(s.pdays, own.pdays) AS pdays,
        coalesce(s.previous, own.previous) AS previous,
        coalesce(s.poutcome, own.poutcome) AS poutcome,
        if(isfinite(s.emp_var_rate), s.emp_var_rate, own.emp_var_rate) AS emp_var_rate,
        if(isfinite(s.cons_price_idx), s.cons_price_idx, own.cons_price_idx) AS cons_price_idx,
        if(isfinite(s.cons_conf_idx), s.cons_conf_idx, own.cons_conf_idx) AS cons_conf_idx,
        if(isfinite(s.euribor3m), s.euribor3m, own.euribor3m) AS euribor3m,
        if(isfinite(s.nr_employed), s.nr_employed, own.nr_employed) AS nr_employed
    FROM (
        SELECT *, unnest((SELECT list_append(list(scenario_id), NULL) FROM scenarios)) AS scenario_id FROM prospects
    ) own
    LEFT JOIN scenarios s USING (scenario_id)
),
$_tree_scores,
turns AS (
    SELECT changed.scenario_id, own.p AS before, changed.p AS after
    FROM scored own JOIN scored changed USING (prospect_id) WHERE own.scenario_id IS NULL
)
SELECT scenario_id, title, count(before) AS prospects, avg(before) AS mean_before, avg(after) AS mean_after,
    count(*) FILTER (before < 0.5 AND after >= 0.5) AS to_yes, count(*) FILTER (before >= 0.5 AND after < 0.5) AS to_no
FROM scenarios LEFT JOIN turns USING (scenario_id)
GROUP BY scenario_id, title
