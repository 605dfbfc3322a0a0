rank() OVER by_score + (count(*) OVER (by_score RANGE CURRENT ROW) - 1) / 2 AS midrank
