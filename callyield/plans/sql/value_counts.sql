SELECT column_name, value, count(*) AS contacts,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS position
FROM contacts UNPIVOT (value FOR column_name IN (y, $_text_features))
GROUP BY column_name, value
