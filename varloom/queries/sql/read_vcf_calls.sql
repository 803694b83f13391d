-- uses: read_vcf_records, read_vcf_headers
WITH cells AS (
    SELECT path, line_no, chr, pos, string_split(f[9], ':') AS keys, generate_subscripts(samples, 1) AS sample_no,
           unnest(samples) AS sample_id, string_split(unnest(f[10:]), ':') AS cell
    FROM read_vcf_records JOIN vcf_data_lines USING (path, line_no) JOIN read_vcf_headers USING (path)
), typed AS (
    SELECT *, [cell[list_position(keys, key)] FOR key IN ['AD', 'DP', 'GQ', 'PL', 'LAD']] AS texts,
           [if(regexp_full_match(t, '\d{1,9}(,\d{1,9})*'), try_cast(string_split(t, ',') AS INTEGER[]), NULL)
            FOR t IN texts] AS lists
    FROM cells
)
SELECT path, line_no, sample_no::INTEGER AS sample_no, sample_id, chr, pos,
       coalesce(nullif(cell[list_position(keys, 'GT')], ''), '.') AS gt, lists[1] AS ad,
       if(len(lists[2]) = 1, lists[2][1], NULL) AS dp, if(len(lists[3]) = 1, lists[3][1], NULL) AS gq,
       lists[4] AS pl, lists[5] AS lad
FROM typed
