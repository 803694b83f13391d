-- uses: vcf_data_lines
SELECT path, line_no, f[1] AS chr, f[2]::BIGINT AS pos, nullif(f[3], '.') AS id, upper(f[4]) AS ref,
       if(f[5] = '.', [], string_split(upper(f[5]), ',')) AS alts,
       if(regexp_full_match(f[6], '[-+.0-9eE]+') AND isfinite(try_cast(f[6] AS DOUBLE)), f[6]::DOUBLE, NULL) AS qual,
       nullif(f[7], '.') AS filter, nullif(f[8], '.') AS info, len(f[10:])::INTEGER AS n_samples
FROM vcf_data_lines
WHERE reason IS NULL AND starts_with(path, 'joint/')
