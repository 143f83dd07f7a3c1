WITH t AS (
  SELECT CASE WHEN an >= 1 AND regexp_full_match(hrmn, '[0-9]{4}')
              AND CAST(substr(hrmn, 1, 2) AS INTEGER) <= 23 AND CAST(substr(hrmn, 3, 2) AS INTEGER) <= 59
         THEN try(make_timestamp(an, mois, jour, CAST(substr(hrmn, 1, 2) AS INTEGER),
                                 CAST(substr(hrmn, 3, 2) AS INTEGER), 0)) END AS ts
  FROM curated_accidents)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
