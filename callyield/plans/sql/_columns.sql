-- The 20 features in order, then the outcome.
columns AS (
    SELECT column_name AS feature, CAST(row_number() OVER () AS INTEGER) AS position,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE 'string' END AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (contact_id, customer_id, manager_id, contact_ts, loaded_at) FROM contacts)
)
