WITH l_lum AS (SELECT "lum" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "lum") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "lum" IS NOT NULL GROUP BY "lum"), k_lum AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_lum),
l_agg AS (SELECT "agg" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "agg") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "agg" IS NOT NULL GROUP BY "agg"), k_agg AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_agg),
l_int AS (SELECT "int" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "int") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "int" IS NOT NULL GROUP BY "int"), k_int AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_int),
l_atm AS (SELECT "atm" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "atm") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "atm" IS NOT NULL GROUP BY "atm"), k_atm AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_atm),
l_col AS (SELECT "col" AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, "col") - 1 AS INTEGER) AS i FROM curated_accidents WHERE "col" IS NOT NULL GROUP BY "col"), k_col AS (SELECT CAST(count(*) AS INTEGER) AS k FROM l_col)
SELECT t.Num_Acc, t."lum", t."agg", t."int", t."atm", t."col", [CASE WHEN j = l_lum.i THEN 1.0 ELSE 0.0 END FOR j IN range(k_lum.k)] AS lum_vec, [CASE WHEN j = l_agg.i THEN 1.0 ELSE 0.0 END FOR j IN range(k_agg.k)] AS agg_vec, [CASE WHEN j = l_int.i THEN 1.0 ELSE 0.0 END FOR j IN range(k_int.k)] AS int_vec, [CASE WHEN j = l_atm.i THEN 1.0 ELSE 0.0 END FOR j IN range(k_atm.k)] AS atm_vec, [CASE WHEN j = l_col.i THEN 1.0 ELSE 0.0 END FOR j IN range(k_col.k)] AS col_vec
FROM curated_accidents t
LEFT JOIN l_lum ON t."lum" = l_lum.v CROSS JOIN k_lum
LEFT JOIN l_agg ON t."agg" = l_agg.v CROSS JOIN k_agg
LEFT JOIN l_int ON t."int" = l_int.v CROSS JOIN k_int
LEFT JOIN l_atm ON t."atm" = l_atm.v CROSS JOIN k_atm
LEFT JOIN l_col ON t."col" = l_col.v CROSS JOIN k_col
