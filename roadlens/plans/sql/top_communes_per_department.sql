WITH c AS (SELECT dep, com, count(*) AS n FROM curated_accidents GROUP BY dep, com)
SELECT dep, CAST(row_number() OVER (PARTITION BY dep ORDER BY n DESC, com) AS INTEGER) AS rank, com, n
FROM c QUALIFY rank <= 3
