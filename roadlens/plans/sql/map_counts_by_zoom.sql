WITH p AS (
  SELECT (long + 180) / 360 AS across,
         CASE WHEN lat <= -90 THEN 1 ELSE (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 END AS down
  FROM curated_accidents
  WHERE isfinite(lat) AND isfinite(long) AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * across))) AS INTEGER) AS x,
       CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * down))) AS INTEGER) AS y, count(*) AS n
FROM p, range(13) z(zoom)
GROUP BY ALL
