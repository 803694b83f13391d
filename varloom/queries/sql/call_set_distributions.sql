-- uses: normalize_cohort, read_vcf_calls
WITH alleles AS (
    SELECT path, qual, summed_dp, regexp_full_match(alt, '[ACGTN]+') AS spelled, length(alt) - length(ref) AS growth,
           [ref[i] || '>' || alt[i] FOR i IN generate_series(1, length(ref)) IF ref[i] <> alt[i]] AS changes,
           [entry[4:] FOR entry IN string_split(info, ';') IF split_part(entry, '=', 1) = 'DP'][1] AS dp
    FROM normalize_cohort
    LEFT JOIN (SELECT path, line_no, sum(dp) AS summed_dp FROM read_vcf_calls GROUP BY ALL) USING (path, line_no)
    WHERE alt NOT IN ('<NON_REF>', '<*>', '.')
)
SELECT path, metric, bucket, count(*) AS n
FROM (
    SELECT path, unnest(['substitution', 'indel_length', 'quality', 'depth']) AS metric,
           unnest([
               if(spelled AND growth = 0 AND len(changes) = 1, changes[1], NULL),
               if(spelled AND growth <> 0, growth::VARCHAR, NULL),
               coalesce((floor(qual / 10) * 10)::HUGEINT::VARCHAR, 'NA'),
               coalesce(if(regexp_full_match(dp, '\d{1,9}'), try_cast(dp AS INTEGER), summed_dp)::VARCHAR, 'NA')
           ]) AS bucket
    FROM alleles
)
WHERE bucket IS NOT NULL
GROUP BY ALL
