SELECT manager_id, count(duration) FILTER (y = 'yes') AS calls_yes, count(duration) FILTER (y = 'no') AS calls_no,
    median(CAST(duration AS DOUBLE)) FILTER (y = 'yes') AS median_yes,
    median(CAST(duration AS DOUBLE)) FILTER (y = 'no') AS median_no,
    median_yes / nullif(median_no, 0) AS ratio
FROM contacts WHERE manager_id IS NOT NULL GROUP BY manager_id
