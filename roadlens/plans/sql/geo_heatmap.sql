SELECT CAST(floor(lat / 0.1) AS BIGINT) AS cell_lat, CAST(floor(long / 0.1) AS BIGINT) AS cell_lon, count(*) AS n
FROM curated_accidents
WHERE lat IS NOT NULL AND long IS NOT NULL AND isfinite(lat) AND isfinite(long)
  AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
GROUP BY 1, 2
