-- Contacts with null for every kind of missing number, with their age group and whether they were won.
calls AS (
    SELECT * REPLACE (
            if(isfinite(emp_var_rate), emp_var_rate, NULL) AS emp_var_rate,
            if(isfinite(cons_price_idx), cons_price_idx, NULL) AS cons_price_idx,
            if(isfinite(cons_conf_idx), cons_conf_idx, NULL) AS cons_conf_idx,
            if(isfinite(euribor3m), euribor3m, NULL) AS euribor3m,
            if(isfinite(nr_employed), nr_employed, NULL) AS nr_employed
        ),
        CASE WHEN age < 0 THEN NULL WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' WHEN age < 100 THEN '65+' END AS age_group,
        y IS NOT DISTINCT FROM 'yes' AS won
    FROM contacts
)
