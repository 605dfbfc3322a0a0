WITH $_signs
SELECT prospect_id, CAST(row_number() OVER (PARTITION BY prospect_id ORDER BY rule) AS INTEGER) AS position, severity,
    message
FROM signs JOIN rules USING (rule) WHERE applies
