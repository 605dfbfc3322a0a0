-- The rate of every non-null value of every dimension.
$_calls,
segments AS (
    SELECT dimension, value, $_rate
    FROM (UNPIVOT calls ON age_group, $_text_features INTO NAME dimension VALUE value)
    GROUP BY dimension, value
)
