-- uses: normal_forms
SELECT caller, sample_id, chr, norm_pos AS pos, norm_ref AS ref, norm_alt AS alt,
       max(len([item FOR item IN string_split_regex(gt, '[/|]') IF item = k::VARCHAR]))::INTEGER AS copies
FROM (
    SELECT caller, sample_id, chr, pos, upper(ref) AS ref, gt,
           generate_subscripts(string_split(alt, ','), 1) AS k, unnest(string_split(upper(alt), ',')) AS alt
    FROM benchmark_calls
)
JOIN normal_forms USING (chr, pos, ref, alt)
GROUP BY ALL
HAVING copies > 0
