WITH $_scored_prospects,
best AS (
    SELECT CAST(listed_at AS DATE) AS list_day, customer_id, prospect_id, round(p, 4) AS probability
    FROM scored WHERE customer_id IS NOT NULL AND listed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_day, customer_id ORDER BY probability DESC, prospect_id) = 1
)
SELECT list_day,
    CAST(row_number() OVER (PARTITION BY list_day ORDER BY probability DESC, customer_id) AS INTEGER) AS position,
    customer_id, prospect_id, probability
FROM best QUALIFY position <= 20
