-- uses: compare_callsets, read_regions
WITH placed AS (
    SELECT c.*, bool_or(region_set = 'repeats') AS in_repeat
    FROM compare_callsets c JOIN read_regions r ON r.chr = c.chr AND pos BETWEEN start_pos AND end_pos
    GROUP BY ALL
    HAVING bool_or(region_set = 'confident')
)
SELECT caller, variant_type, in_repeat, count(*) FILTER (verdict = 'TP') AS tp,
       count(*) FILTER (query_copies > 0) - tp AS fp, count(*) FILTER (truth_copies > 0) - tp AS fn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1
FROM placed
GROUP BY caller, variant_type, in_repeat
