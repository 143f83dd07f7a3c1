WITH r AS (SELECT *, coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match("an", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  THEN TRY_CAST("an" AS DOUBLE) END) AS INTEGER), 0) AS own FROM raw_accidents)
, kept AS (SELECT own, count(*) AS copies, bool_or(year = own) AS in_place FROM r
  GROUP BY own, "Num_Acc", "an", "mois", "jour", "hrmn", "lum", "agg", "int", "atm", "col", "com", "adr", "gps", "lat", "long", "dep")
SELECT own AS year, count(*) AS rows, CAST(sum(copies - 1) AS BIGINT) AS dropped, count(*) FILTER (WHERE NOT in_place) AS moved
FROM kept GROUP BY own
