WITH c AS (SELECT dep, an, count(*) AS n FROM curated_accidents
           WHERE an IS NOT NULL AND an <> 0 GROUP BY dep, an)
SELECT a.dep, a.an, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS change
FROM c a LEFT JOIN c b ON a.dep IS NOT DISTINCT FROM b.dep AND b.an = a.an - 1
