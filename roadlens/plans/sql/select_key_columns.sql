SELECT Num_Acc, an, mois, jour, hrmn, lat, long, dep, atm FROM curated_accidents
