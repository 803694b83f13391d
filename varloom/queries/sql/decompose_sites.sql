-- uses: vcf_alleles, read_vcf_headers
WITH entries AS (
    SELECT path, line_no, alt_index AS k, info_numbers,
           generate_subscripts(string_split(info, ';'), 1) AS entry_no, unnest(string_split(info, ';')) AS entry
    FROM vcf_alleles JOIN read_vcf_headers USING (path)
), cut AS (
    SELECT path, line_no, k AS alt_index, entry_no, entry, split_part(entry, '=', 1) || '=' AS key,
           string_split(entry[length(key) + 1:], ',') AS items,
           CASE [d[length(key) + 1:] FOR d IN info_numbers IF starts_with(d, key)][1]
               WHEN 'A' THEN [k - 1] WHEN 'R' THEN [0, k] WHEN 'G' THEN [0, k * (k + 1) // 2, k * (k + 3) // 2]
           END AS kept,
           if(kept IS NULL OR NOT contains(entry, '='), entry,
              key || array_to_string([coalesce(items[i + 1], '.') FOR i IN kept], ',')) AS written
    FROM entries
)
SELECT path, line_no, alt_index, chr, pos, ref, alt, string_agg(written, ';' ORDER BY entry_no) AS info
FROM vcf_alleles
LEFT JOIN cut USING (path, line_no, alt_index)
GROUP BY ALL
