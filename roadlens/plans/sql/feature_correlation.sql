WITH r AS (SELECT CAST(c.lat AS DOUBLE) AS lat, CAST(c.long AS DOUBLE) AS long, CAST(c.hour AS DOUBLE) AS hour, CAST(c.mois AS DOUBLE) AS mois, CAST(c.jour AS DOUBLE) AS jour, CAST(s.grav AS DOUBLE) AS grav FROM curated_accidents c JOIN accident_severity s ON c.Num_Acc = s.Num_Acc WHERE c.lat IS NOT NULL AND NOT isnan(CAST(c.lat AS DOUBLE)) AND c.long IS NOT NULL AND NOT isnan(CAST(c.long AS DOUBLE)) AND c.hour IS NOT NULL AND NOT isnan(CAST(c.hour AS DOUBLE)) AND c.mois IS NOT NULL AND NOT isnan(CAST(c.mois AS DOUBLE)) AND c.jour IS NOT NULL AND NOT isnan(CAST(c.jour AS DOUBLE)) AND s.grav IS NOT NULL AND NOT isnan(CAST(s.grav AS DOUBLE)))
SELECT 'lat' AS col_a, 'long' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(lat) > 0 AND stddev_pop(long) > 0 THEN corr(lat, long) END AS corr FROM r
UNION ALL SELECT 'lat' AS col_a, 'hour' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(lat) > 0 AND stddev_pop(hour) > 0 THEN corr(lat, hour) END AS corr FROM r
UNION ALL SELECT 'lat' AS col_a, 'mois' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(lat) > 0 AND stddev_pop(mois) > 0 THEN corr(lat, mois) END AS corr FROM r
UNION ALL SELECT 'lat' AS col_a, 'jour' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(lat) > 0 AND stddev_pop(jour) > 0 THEN corr(lat, jour) END AS corr FROM r
UNION ALL SELECT 'lat' AS col_a, 'grav' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(lat) > 0 AND stddev_pop(grav) > 0 THEN corr(lat, grav) END AS corr FROM r
UNION ALL SELECT 'long' AS col_a, 'hour' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(long) > 0 AND stddev_pop(hour) > 0 THEN corr(long, hour) END AS corr FROM r
UNION ALL SELECT 'long' AS col_a, 'mois' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(long) > 0 AND stddev_pop(mois) > 0 THEN corr(long, mois) END AS corr FROM r
UNION ALL SELECT 'long' AS col_a, 'jour' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(long) > 0 AND stddev_pop(jour) > 0 THEN corr(long, jour) END AS corr FROM r
UNION ALL SELECT 'long' AS col_a, 'grav' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(long) > 0 AND stddev_pop(grav) > 0 THEN corr(long, grav) END AS corr FROM r
UNION ALL SELECT 'hour' AS col_a, 'mois' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(hour) > 0 AND stddev_pop(mois) > 0 THEN corr(hour, mois) END AS corr FROM r
UNION ALL SELECT 'hour' AS col_a, 'jour' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(hour) > 0 AND stddev_pop(jour) > 0 THEN corr(hour, jour) END AS corr FROM r
UNION ALL SELECT 'hour' AS col_a, 'grav' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(hour) > 0 AND stddev_pop(grav) > 0 THEN corr(hour, grav) END AS corr FROM r
UNION ALL SELECT 'mois' AS col_a, 'jour' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(mois) > 0 AND stddev_pop(jour) > 0 THEN corr(mois, jour) END AS corr FROM r
UNION ALL SELECT 'mois' AS col_a, 'grav' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(mois) > 0 AND stddev_pop(grav) > 0 THEN corr(mois, grav) END AS corr FROM r
UNION ALL SELECT 'jour' AS col_a, 'grav' AS col_b, CASE WHEN count(*) >= 2 AND stddev_pop(jour) > 0 AND stddev_pop(grav) > 0 THEN corr(jour, grav) END AS corr FROM r
