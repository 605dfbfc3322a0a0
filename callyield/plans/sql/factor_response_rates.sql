WITH $_calls,
factors AS (
    SELECT won, duration > 300 AS long_call, poutcome = 'success' AS previous_success, contact = 'cellular' AS cellular,
        housing = 'no' AND loan = 'no' AS no_loans, job IN ('retired', 'management', 'admin.') AS favoured_job,
        emp_var_rate < -1.5 AS low_emp_var, pdays < 30 AS warm_lead, duration < 100 AS short_call,
        campaign > 10 AS fatigue
    FROM calls
)
SELECT factor, count(*) FILTER (applies) AS contacts, 100 * avg(CAST(won AS INTEGER)) FILTER (applies) AS rate_pct,
    100 * avg(CAST(won AS INTEGER)) FILTER (applies IS NOT TRUE) AS rest_rate_pct
FROM (SELECT column_name AS factor FROM (DESCRIBE SELECT * EXCLUDE (won) FROM factors))
LEFT JOIN (FROM factors UNPIVOT INCLUDE NULLS (applies FOR factor IN (COLUMNS(* EXCLUDE (won))))) USING (factor)
GROUP BY factor
