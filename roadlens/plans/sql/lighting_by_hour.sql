SELECT hour, lum, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY hour) AS share_of_hour
FROM curated_accidents GROUP BY hour, lum
