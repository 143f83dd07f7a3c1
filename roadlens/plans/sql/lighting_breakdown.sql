WITH c AS (SELECT lum, count(*) AS n FROM curated_accidents WHERE lum IS NOT NULL GROUP BY lum),
t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY n DESC, lum) AS INTEGER) AS rank, lum, n, n / total AS share
FROM c, t QUALIFY rank <= 10
