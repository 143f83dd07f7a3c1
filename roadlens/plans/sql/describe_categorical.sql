WITH v AS (
  SELECT 'dep' AS column_name, dep AS x FROM curated_accidents
  UNION ALL SELECT 'gps', gps FROM curated_accidents
  UNION ALL SELECT 'com', com FROM curated_accidents
  UNION ALL SELECT 'hrmn', hrmn FROM curated_accidents
  UNION ALL SELECT 'lum', lum FROM curated_accidents
  UNION ALL SELECT 'agg', agg FROM curated_accidents
  UNION ALL SELECT 'int', "int" FROM curated_accidents
  UNION ALL SELECT 'atm', atm FROM curated_accidents
  UNION ALL SELECT 'col', col FROM curated_accidents
  UNION ALL SELECT 'adr', adr FROM curated_accidents),
c AS (SELECT column_name, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY 1, 2),
t AS (SELECT column_name, x AS top, n AS freq FROM c
      QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, x) = 1)
SELECT names.column_name, coalesce(sum(c.n), 0) AS count, count(c.x) AS unique, any_value(t.top) AS top, any_value(t.freq) AS freq
FROM (SELECT unnest(['dep','gps','com','hrmn','lum','agg','int','atm','col','adr']) AS column_name) names
LEFT JOIN c USING (column_name) LEFT JOIN t USING (column_name)
GROUP BY names.column_name
