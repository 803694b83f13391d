-- uses: benchmark_by_repeat_context
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1
FROM (
    SELECT caller, variant_type, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn
    FROM benchmark_by_repeat_context
    GROUP BY ALL
)
