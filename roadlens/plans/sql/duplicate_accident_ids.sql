SELECT Num_Acc, count(*) AS rows, count(DISTINCT ("Num_Acc", "an", "mois", "jour", "hrmn", "lum", "agg", "int", "atm", "col", "com", "adr", "gps", "lat", "long", "dep")) AS versions, count(DISTINCT batch_file) AS files FROM raw_accidents GROUP BY Num_Acc HAVING count(*) > 1
