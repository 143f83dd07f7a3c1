SELECT an, dep, count(*) AS n FROM curated_accidents GROUP BY an, dep
