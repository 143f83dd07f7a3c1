SELECT Num_Acc, an, dep, hrmn, lat, long FROM curated_accidents ORDER BY Num_Acc LIMIT 5
