SELECT 'Num_Acc' AS column_name, count(*) FILTER (WHERE "Num_Acc" IS NULL OR "Num_Acc" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'an' AS column_name, count(*) FILTER (WHERE "an" IS NULL OR "an" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'mois' AS column_name, count(*) FILTER (WHERE "mois" IS NULL OR "mois" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'jour' AS column_name, count(*) FILTER (WHERE "jour" IS NULL OR "jour" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'hrmn' AS column_name, count(*) FILTER (WHERE "hrmn" IS NULL OR "hrmn" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'lum' AS column_name, count(*) FILTER (WHERE "lum" IS NULL OR "lum" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'agg' AS column_name, count(*) FILTER (WHERE "agg" IS NULL OR "agg" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'int' AS column_name, count(*) FILTER (WHERE "int" IS NULL OR "int" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'atm' AS column_name, count(*) FILTER (WHERE "atm" IS NULL OR "atm" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'col' AS column_name, count(*) FILTER (WHERE "col" IS NULL OR "col" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'com' AS column_name, count(*) FILTER (WHERE "com" IS NULL OR "com" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'adr' AS column_name, count(*) FILTER (WHERE "adr" IS NULL OR "adr" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'gps' AS column_name, count(*) FILTER (WHERE "gps" IS NULL OR "gps" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'lat' AS column_name, count(*) FILTER (WHERE "lat" IS NULL OR "lat" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'long' AS column_name, count(*) FILTER (WHERE "long" IS NULL OR "long" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'dep' AS column_name, count(*) FILTER (WHERE "dep" IS NULL OR "dep" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS n_missing, count(*) AS n_rows FROM raw_accidents
UNION ALL SELECT 'batch_file' AS column_name, count(*) FILTER (WHERE "batch_file" IS NULL OR "batch_file" IN ('nan', 'None')) AS n_missing, count(*) AS n_rows FROM raw_accidents
