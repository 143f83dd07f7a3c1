WITH ids AS (SELECT DISTINCT Num_Acc FROM curated_accidents)
SELECT
  (SELECT count(*) FROM ids) AS accidents,
  (SELECT count(*) FROM ids JOIN accident_severity s USING (Num_Acc) WHERE s.grav IS NOT NULL) AS labelled,
  (SELECT count(*) FROM ids JOIN accident_severity s USING (Num_Acc) WHERE s.grav IS NULL) AS null_labels,
  (SELECT count(*) FROM ids WHERE Num_Acc NOT IN (SELECT Num_Acc FROM accident_severity)) AS unlabelled,
  (SELECT count(*) FROM accident_severity WHERE Num_Acc NOT IN (SELECT Num_Acc FROM ids)) AS orphan_labels
