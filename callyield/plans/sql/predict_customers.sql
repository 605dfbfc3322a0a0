WITH $_scored_prospects
SELECT prospect_id, printf('CUST_%03d', row_number() OVER (ORDER BY prospect_id)) AS customer_ref, $_decision, age,
    coalesce(COLUMNS(['job', 'marital', 'education', 'credit_default', 'housing', 'loan', 'contact']), 'nan'),
    coalesce(month, 'nan') AS month, coalesce(day_of_week, 'nan') AS day_of_week, duration, campaign, pdays, previous,
    coalesce(poutcome, 'nan') AS poutcome,
    if(isfinite(emp_var_rate), emp_var_rate, NULL) AS emp_var_rate,
    if(isfinite(cons_price_idx), cons_price_idx, NULL) AS cons_price_idx,
    if(isfinite(cons_conf_idx), cons_conf_idx, NULL) AS cons_conf_idx,
    if(isfinite(euribor3m), euribor3m, NULL) AS euribor3m,
    if(isfinite(nr_employed), nr_employed, NULL) AS nr_employed
FROM scored
