SELECT hour, count(*) AS n FROM curated_accidents GROUP BY hour
