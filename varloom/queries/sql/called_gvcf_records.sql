-- The distinct gVCF records on the called contigs, with their ALTs that are spelled out in bases.
SELECT DISTINCT *, [alt FOR alt IN alts IF regexp_full_match(alt, '[ACGTN]+')] AS real_alts
FROM gvcf_records
WHERE regexp_full_match(chr, 'chr([1-9]|1[0-9]|2[0-2]|X)')
