SELECT atm, lum, count(*) AS n FROM curated_accidents GROUP BY atm, lum
