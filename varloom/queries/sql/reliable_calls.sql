-- The calls that count, with the number of ALT copies that each stands for.
SELECT *, CASE WHEN gt IN ('1/1', '1|1') THEN 2 WHEN gt IN ('0/1', '1/0', '0|1', '1|0') THEN 1 ELSE 0 END AS copies
FROM genotypes
WHERE filter = 'PASS' AND lad >= 20
