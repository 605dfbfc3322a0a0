WITH $_segments,
axes (dimension, labels) AS (
    VALUES ('age_group', ['<25', '25-34', '35-44', '45-54', '55-64', '65+']),
        ('month', ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'])
),
panels (panel, label, position, value) AS (
    SELECT 'kpi', unnest(['total', 'yes_pct', 'no_pct', 'imbalance']), unnest([1, 2, 3, 4]),
        unnest([contacts, yes_pct, no_pct, imbalance])
    FROM ($stream_dashboard_kpis)
    UNION ALL
    SELECT 'job', value, row_number() OVER (ORDER BY rate_pct, value), rate_pct FROM segments WHERE dimension = 'job'
    UNION ALL
    SELECT dimension, value, place, rate_pct
    FROM (SELECT dimension, unnest(labels) AS value, generate_subscripts(labels, 1) AS place FROM axes)
    LEFT JOIN segments USING (dimension, value)
    UNION ALL
    SELECT 'target', y, row_number() OVER (ORDER BY count(*) DESC, y), count(*)
    FROM calls WHERE y IS NOT NULL GROUP BY y
)
SELECT * REPLACE (CAST(position AS INTEGER) AS position) FROM panels
