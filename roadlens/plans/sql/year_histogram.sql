SELECT CAST(floor(an / 1) * 1 AS INTEGER) AS bucket, count(*) AS n
FROM curated_accidents GROUP BY 1
