-- Each customer's newest profile, scored.
$_scored_prospects,
customers AS (
    SELECT *, round(p, 4) AS probability FROM scored WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY listed_at DESC NULLS LAST, prospect_id DESC) = 1
)
