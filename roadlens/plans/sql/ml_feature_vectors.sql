WITH l_dep AS (SELECT "dep" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "dep") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "dep" IS NOT NULL GROUP BY "dep"), k_dep AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_dep),
l_gps AS (SELECT "gps" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "gps") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "gps" IS NOT NULL GROUP BY "gps"), k_gps AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_gps),
l_com AS (SELECT "com" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "com") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "com" IS NOT NULL GROUP BY "com"), k_com AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_com),
l_atm AS (SELECT "atm" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "atm") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "atm" IS NOT NULL GROUP BY "atm"), k_atm AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_atm),
l_col AS (SELECT "col" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "col") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "col" IS NOT NULL GROUP BY "col"), k_col AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_col),
m AS (SELECT avg(lat) AS mlat, avg(long) AS mlong FROM curated_accidents)
SELECT t.Num_Acc, [coalesce(t.lat, m.mlat), coalesce(t.long, m.mlong), CAST(coalesce(t.hour, 0) AS DOUBLE), CAST(coalesce(l_dep.i, k_dep.k) AS DOUBLE), CAST(coalesce(l_gps.i, k_gps.k) AS DOUBLE), CAST(coalesce(l_com.i, k_com.k) AS DOUBLE), CAST(coalesce(l_atm.i, k_atm.k) AS DOUBLE), CAST(coalesce(l_col.i, k_col.k) AS DOUBLE)] AS features
FROM curated_accidents t CROSS JOIN m
LEFT JOIN l_dep ON t."dep" = l_dep.v CROSS JOIN k_dep
LEFT JOIN l_gps ON t."gps" = l_gps.v CROSS JOIN k_gps
LEFT JOIN l_com ON t."com" = l_com.v CROSS JOIN k_com
LEFT JOIN l_atm ON t."atm" = l_atm.v CROSS JOIN k_atm
LEFT JOIN l_col ON t."col" = l_col.v CROSS JOIN k_col
