count(*) FILTER (yes AND won) AS tp, count(*) FILTER (yes AND NOT won) AS fp,
count(*) FILTER (NOT yes AND won) AS fn, count(*) FILTER (NOT yes AND NOT won) AS tn
