if(p >= 0.5, 'YES', 'NO') AS prediction, round(p, 4) AS probability, round(2 * abs(p - 0.5), 4) AS confidence
