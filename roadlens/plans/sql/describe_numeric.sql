WITH v AS (
  SELECT 'lat' AS column_name, 1 AS pos, CASE WHEN isnan(lat) THEN NULL ELSE lat END AS x FROM curated_accidents
  UNION ALL SELECT 'long', 2, CASE WHEN isnan(long) THEN NULL ELSE long END FROM curated_accidents
  UNION ALL SELECT 'hour', 3, CAST(hour AS DOUBLE) FROM curated_accidents
  UNION ALL SELECT 'an', 4, CAST(an AS DOUBLE) FROM curated_accidents
  UNION ALL SELECT 'mois', 5, CAST(mois AS DOUBLE) FROM curated_accidents
  UNION ALL SELECT 'jour', 6, CAST(jour AS DOUBLE) FROM curated_accidents)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY column_name
