-- uses: gvcf_record_changes
SELECT sample_id,
       count(*) FILTER (len(real_alts) = 0) AS n_blocks,
       count(*) FILTER (len(real_alts) > 0) AS n_records,
       count(*) FILTER (len(real_alts) > 1) AS n_multiallelic,
       count(*) FILTER (len(snps) > 0) AS n_snps,
       count(*) FILTER (list_max([len(change) FOR change IN changes]) > 1) AS n_mnps,
       count(*) FILTER (len(indels) > 0) AS n_indels,
       sum(len([s FOR s IN snps IF regexp_full_match(s, '[AG]>[AG]|[CT]>[CT]')]))::BIGINT AS transitions,
       sum(len([s FOR s IN snps IF regexp_full_match(s, '[AG]>[CT]|[CT]>[AG]')]))::BIGINT AS transversions,
       transitions / nullif(transversions, 0) AS tstv_ratio,
       coalesce(tstv_ratio < 1 OR tstv_ratio >= 6, false) AS unusual_tstv
FROM gvcf_record_changes
GROUP BY sample_id
