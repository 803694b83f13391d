-- uses: read_vcf_records
WITH parsed AS (
    SELECT *,
           [[entry[length(key) + 2:] FOR entry IN string_split(info, ';') IF split_part(entry, '=', 1) = key][1]
            FOR key IN ['QD', 'MQ', 'MQRankSum', 'ReadPosRankSum', 'FS', 'SOR']] AS texts,
           [if(regexp_full_match(t, '[-+.0-9eE]+') AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)
            FOR t IN texts] AS v,
           nullif(filter, 'PASS') AS earlier_label
    FROM read_vcf_records
)
SELECT path, line_no, chr, pos,
       v[1] AS qd, v[2] AS mq, v[3] AS mq_rank_sum, v[4] AS read_pos_rank_sum, v[5] AS fs, v[6] AS sor,
       coalesce(qd < 2 OR fs > 60 OR mq < 40 OR mq_rank_sum < -12.5 OR read_pos_rank_sum < -8, false) AS failed,
       if(failed, concat_ws(';', earlier_label, 'HARD_FILTER'), coalesce(earlier_label, 'PASS')) AS filter
FROM parsed
