SELECT count(*) AS n FROM curated_accidents
