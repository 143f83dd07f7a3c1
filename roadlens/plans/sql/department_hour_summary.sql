SELECT dep, hour, count(*) AS n, avg(lat) AS mean_lat, avg(long) AS mean_long
FROM curated_accidents GROUP BY dep, hour
