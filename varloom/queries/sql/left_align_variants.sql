-- uses: normal_forms
SELECT * FROM normal_forms
SEMI JOIN (SELECT chr, pos, upper(ref) AS ref, unnest(string_split(upper(alt), ',')) AS alt FROM benchmark_calls)
    USING (chr, pos, ref, alt)
