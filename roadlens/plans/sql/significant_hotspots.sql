WITH c AS (
  SELECT CAST(floor(lat / 0.1) AS BIGINT) AS cell_lat, CAST(floor(long / 0.1) AS BIGINT) AS cell_lon, count(*) AS n
  FROM curated_accidents
  WHERE isfinite(lat) AND isfinite(long) AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
  GROUP BY 1, 2),
t AS (SELECT count(*) AS cells, avg(n) AS m, stddev_pop(n) AS s, min(n) < max(n) AS differ FROM c),
near AS (
  SELECT a.cell_lat, a.cell_lon, a.n, count(*) AS k, sum(b.n) AS total
  FROM c a JOIN c b ON b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1 AND b.cell_lon BETWEEN a.cell_lon - 1 AND a.cell_lon + 1
  GROUP BY ALL),
z AS (
  SELECT cell_lat, cell_lon, n, CASE WHEN cells > 1 AND k < cells AND differ
    THEN (total - k * m) / (s * sqrt((cells * k - k * k) / (cells - 1))) END AS z
  FROM near, t)
SELECT *, coalesce(z >= 1.96, false) AS hotspot FROM z
