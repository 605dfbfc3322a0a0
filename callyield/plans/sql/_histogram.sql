-- Bins the rows (y, x, bins) of "measured".
ranges AS (
    SELECT y, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM measured WHERE y IN ('yes', 'no') AND x IS NOT NULL GROUP BY y, bins
),
counts AS (
    SELECT y, least(floor(ranges.bins * (x - low) / (high - low)), ranges.bins - 1) AS bin, count(*) AS size
    FROM measured JOIN ranges USING (y) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT y, CAST(bin AS INTEGER) AS bin, low + bin * (high - low) / bins AS bin_start,
    low + (bin + 1) * (high - low) / bins AS bin_end, coalesce(size, 0) AS contacts
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN counts USING (y, bin)
