WITH r AS (
  SELECT row_number() OVER () AS id, lum, agg, "int", atm, col, gps, com, dep, hour, grav
  FROM curated_accidents LEFT JOIN accident_severity USING (Num_Acc)),
v AS (
  SELECT id, unnest(['lum', 'agg', 'int', 'atm', 'col', 'gps', 'com', 'dep', 'hour', 'grav']) AS name, unnest(range(10)) AS pos,
         unnest([lum, agg, "int", atm, col, gps, com, dep, CAST(hour AS VARCHAR), CAST(grav AS VARCHAR)]) AS value
  FROM r),
names AS (SELECT DISTINCT name, pos FROM v),
pairs AS (SELECT a.name AS col_a, b.name AS col_b FROM names a JOIN names b ON a.pos < b.pos),
o AS (
  SELECT a.name AS col_a, b.name AS col_b, a.value AS a, b.value AS b, count(*) AS o
  FROM v a JOIN v b ON a.id = b.id AND a.pos < b.pos
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY ALL),
e AS (
  SELECT *, sum(o) OVER (PARTITION BY col_a, col_b) AS n,
         sum(o) OVER (PARTITION BY col_a, col_b, a) * sum(o) OVER (PARTITION BY col_a, col_b, b) AS both_sides
  FROM o),
x AS (
  SELECT col_a, col_b, max(n) AS n, max(n) * (sum(o * o / both_sides) - 1) AS chi2, least(count(DISTINCT a), count(DISTINCT b)) - 1 AS fewer
  FROM e GROUP BY ALL)
SELECT col_a, col_b, CAST(coalesce(n, 0) AS BIGINT) AS n, CASE WHEN fewer > 0 THEN sqrt(greatest(0, chi2) / (n * fewer)) END AS v
FROM pairs LEFT JOIN x USING (col_a, col_b)
