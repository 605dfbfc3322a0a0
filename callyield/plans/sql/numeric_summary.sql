WITH $_calls, $_columns
SELECT feature, count(value) AS n, favg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM columns LEFT JOIN (FROM calls UNPIVOT (value FOR feature IN ($_number_features))) USING (feature)
WHERE data_type <> 'string'
GROUP BY feature
