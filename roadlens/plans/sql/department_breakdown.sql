WITH c AS (SELECT dep, count(*) AS n FROM curated_accidents WHERE dep IS NOT NULL GROUP BY dep),
t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY n DESC, dep) AS INTEGER) AS rank, dep, n, n / total AS share
FROM c, t QUALIFY rank <= 10
