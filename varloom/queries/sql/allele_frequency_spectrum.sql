-- uses: variant_summary
SELECT if(length(ref) = length(alt), 'SNP', 'INDEL') AS variant_type, 50 * allele_count // total_samples AS af_percent,
       count(*) AS n_variants, count(*) FILTER (allele_count = 1) AS n_singletons,
       count(*) FILTER (allele_count = 0) AS n_uncarried
FROM variant_summary
GROUP BY ALL
