WITH $_calls
SELECT CAST(date_trunc('month', contact_ts) AS DATE) AS month_start, $_rate,
    favg(emp_var_rate) AS emp_var_rate, favg(cons_price_idx) AS cons_price_idx, favg(cons_conf_idx) AS cons_conf_idx,
    favg(euribor3m) AS euribor3m, favg(nr_employed) AS nr_employed
FROM calls WHERE contact_ts IS NOT NULL GROUP BY month_start
