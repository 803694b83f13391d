-- uses: carried_alleles
WITH compared AS (
    SELECT DISTINCT caller, sample_id FROM benchmark_calls
    WHERE caller <> 'truth' AND sample_id IN (SELECT sample_id FROM benchmark_calls WHERE caller = 'truth')
), called AS (
    SELECT * FROM carried_alleles SEMI JOIN compared USING (caller, sample_id)
), expected AS (
    SELECT compared.caller, t.* EXCLUDE (caller)
    FROM carried_alleles t JOIN compared USING (sample_id)
    WHERE t.caller = 'truth'
)
SELECT caller, sample_id, chr, pos, ref, alt, if(length(ref) = length(alt), 'SNP', 'INDEL') AS variant_type,
       coalesce(called.copies, 0) AS query_copies, coalesce(expected.copies, 0) AS truth_copies,
       CASE WHEN expected.copies IS NULL THEN 'FP' WHEN called.copies IS NULL THEN 'FN'
            WHEN called.copies = expected.copies THEN 'TP' ELSE 'GT_MISMATCH' END AS verdict
FROM called FULL JOIN expected USING (caller, sample_id, chr, pos, ref, alt)
