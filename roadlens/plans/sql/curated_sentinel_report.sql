SELECT * FROM (
  SELECT 'adr' AS column_name, 'adresse_inconnue' AS marker, count(*) FILTER (WHERE adr = 'adresse_inconnue') AS n, count(*) AS n_rows FROM curated_accidents
  UNION ALL SELECT 'com', '00000', count(*) FILTER (WHERE com = '00000'), count(*) FROM curated_accidents
  UNION ALL SELECT 'gps', 'Unknown', count(*) FILTER (WHERE gps = 'Unknown'), count(*) FROM curated_accidents
  UNION ALL SELECT 'dep', 'Unknown', count(*) FILTER (WHERE dep = 'Unknown'), count(*) FROM curated_accidents
  UNION ALL SELECT 'hrmn', '0000', count(*) FILTER (WHERE hrmn = '0000'), count(*) FROM curated_accidents
  UNION ALL SELECT 'an', '0', count(*) FILTER (WHERE an = 0), count(*) FROM curated_accidents
  UNION ALL SELECT 'hour', 'null', count(*) FILTER (WHERE hour IS NULL), count(*) FROM curated_accidents
  UNION ALL SELECT 'lat', 'null', count(*) FILTER (WHERE lat IS NULL), count(*) FROM curated_accidents
  UNION ALL SELECT 'long', 'null', count(*) FILTER (WHERE long IS NULL), count(*) FROM curated_accidents)
