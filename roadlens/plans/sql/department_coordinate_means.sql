WITH r AS (SELECT CASE WHEN "Num_Acc" IN ('nan', 'None') THEN NULL ELSE "Num_Acc" END AS "Num_Acc", CASE WHEN "an" IN ('nan', 'None') THEN NULL ELSE "an" END AS "an", CASE WHEN "mois" IN ('nan', 'None') THEN NULL ELSE "mois" END AS "mois", CASE WHEN "jour" IN ('nan', 'None') THEN NULL ELSE "jour" END AS "jour", CASE WHEN "hrmn" IN ('nan', 'None') THEN NULL ELSE "hrmn" END AS "hrmn", CASE WHEN "lum" IN ('nan', 'None') THEN NULL ELSE "lum" END AS "lum", CASE WHEN "agg" IN ('nan', 'None') THEN NULL ELSE "agg" END AS "agg", CASE WHEN "int" IN ('nan', 'None') THEN NULL ELSE "int" END AS "int", CASE WHEN "atm" IN ('nan', 'None') THEN NULL ELSE "atm" END AS "atm", CASE WHEN "col" IN ('nan', 'None') THEN NULL ELSE "col" END AS "col", CASE WHEN "com" IN ('nan', 'None') THEN NULL ELSE "com" END AS "com", CASE WHEN "adr" IN ('nan', 'None') THEN NULL ELSE "adr" END AS "adr", CASE WHEN "gps" IN ('nan', 'None') THEN NULL ELSE "gps" END AS "gps", CASE WHEN "lat" IN ('nan', 'None') THEN NULL ELSE "lat" END AS "lat", CASE WHEN "long" IN ('nan', 'None') THEN NULL ELSE "long" END AS "long", CASE WHEN "dep" IN ('nan', 'None') THEN NULL ELSE "dep" END AS "dep", year, CASE WHEN batch_file IN ('nan', 'None') THEN NULL ELSE batch_file END AS batch_file FROM raw_accidents)
SELECT dep, avg((CASE WHEN regexp_full_match("lat", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST("lat" AS DOUBLE) END)) AS mean_lat, avg((CASE WHEN regexp_full_match("long", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST("long" AS DOUBLE) END)) AS mean_long, count((CASE WHEN regexp_full_match("lat", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST("lat" AS DOUBLE) END)) AS n_lat, count((CASE WHEN regexp_full_match("long", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST("long" AS DOUBLE) END)) AS n_long, count(*) AS n_rows FROM r GROUP BY dep
