SELECT CAST(floor(hour / 1) * 1 AS INTEGER) AS bucket, count(*) AS n
FROM curated_accidents WHERE hour IS NOT NULL GROUP BY 1
