SELECT c.dep, count(*) AS n_labelled, avg(s.grav) AS mean_grav,
       count(*) FILTER (WHERE s.grav = 4) / count(*) AS fatal_share
FROM curated_accidents c JOIN accident_severity s ON c.Num_Acc = s.Num_Acc
WHERE s.grav IS NOT NULL GROUP BY c.dep
