-- Each gVCF record with the base changes of its same-length ALTs and the length changes of the others.
SELECT sample_id, qual, dp, upper(ref) AS bases,
       [upper(alt) FOR alt IN alts IF upper(alt) NOT IN ('<NON_REF>', '<*>', '.')] AS real_alts,
       [alt FOR alt IN real_alts IF regexp_full_match(alt, '[ACGTN]+')] AS spelled,
       [length(alt) - length(bases) FOR alt IN spelled IF length(alt) <> length(bases)] AS indels,
       [[bases[i] || '>' || alt[i] FOR i IN generate_series(1, length(alt)) IF bases[i] <> alt[i]]
        FOR alt IN spelled IF length(alt) = length(bases)] AS changes,
       [change[1] FOR change IN changes IF len(change) = 1] AS snps
FROM gvcf_records
