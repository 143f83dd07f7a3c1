SELECT CASE WHEN lat IS NULL OR long IS NULL THEN 'missing'
            WHEN NOT isfinite(lat) OR NOT isfinite(long) THEN 'not_finite'
            WHEN lat NOT BETWEEN -90 AND 90 OR long NOT BETWEEN -180 AND 180 THEN 'out_of_range'
            ELSE 'valid' END AS reason, count(*) AS n
FROM curated_accidents GROUP BY 1
