WITH $_cases
SELECT model_name, unnest(['No', 'No', 'Yes', 'Yes']) AS actual, unnest(['No', 'Yes', 'No', 'Yes']) AS predicted,
    unnest([tn, fp, fn, tp]) AS cases
FROM (SELECT model_name, $_counts FROM cases GROUP BY model_name)
