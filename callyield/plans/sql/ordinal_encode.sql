WITH profiles AS (SELECT prospect_id AS row_id, * FROM prospects), $_inputs, $_codes,
encoded AS (
    SELECT row_id AS prospect_id, feature || '_code' AS name, coalesce(code, -1) AS code
    FROM texts LEFT JOIN codes USING (feature, value)
)
SELECT * FROM encoded PIVOT (max(code) FOR name IN (
    job_code, marital_code, education_code, credit_default_code, housing_code, loan_code, contact_code, month_code,
    day_of_week_code, poutcome_code
))
