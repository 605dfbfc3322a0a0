-- Distinct usable scores of labelled contacts, with the decision.
$_calls,
cases AS (
    SELECT *, probability >= 0.5 AS yes
    FROM (SELECT DISTINCT * FROM model_scores WHERE probability BETWEEN 0 AND 1) JOIN calls USING (contact_id)
    WHERE y IN ('yes', 'no')
)
