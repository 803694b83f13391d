-- uses: variant_summary
SELECT s.*, change
FROM variant_summary s
JOIN (
    SELECT chr, pos, ref, alt,
           CASE WHEN min(imported_at) >= '2024-07-01' THEN 'inserted'
                WHEN max(imported_at) < '2024-07-01' THEN 'unchanged'
                ELSE 'updated' END AS change
    FROM reliable_calls
    GROUP BY chr, pos, ref, alt
) USING (chr, pos, ref, alt)
