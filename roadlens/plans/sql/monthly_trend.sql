SELECT an, mois, count(*) AS n FROM curated_accidents GROUP BY an, mois
