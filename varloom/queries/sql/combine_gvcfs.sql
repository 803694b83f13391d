-- uses: gvcf_candidate_sites
WITH covered AS (
    SELECT r.* EXCLUDE (pos), r.pos AS record_pos, s.pos, s.ref AS site_ref, s.alts AS site_alts
    FROM gvcf_candidate_sites s
    JOIN called_gvcf_records r ON r.cohort = s.cohort AND r.chr = s.chr AND s.pos BETWEEN r.pos AND r.end_pos
    QUALIFY row_number() OVER (PARTITION BY s.cohort, s.chr, s.pos, sample_id ORDER BY r.pos DESC) = 1
), mapped AS (
    SELECT *,
           [coalesce([own FOR own IN real_alts IF if(alt = '*',
                          record_pos < pos AND length(own) < length(ref),
                          record_pos = pos AND own || site_ref[length(ref) + 1:] = alt)][1], '<NON_REF>')
            FOR alt IN site_alts] AS own_alts,
           [0] || [list_position(alts, own) FOR own IN own_alts] AS m,
           flatten([[if(m[j] IS NULL OR m[k] IS NULL, NULL,
                        pl[greatest(m[j], m[k]) * (greatest(m[j], m[k]) + 1) // 2 + least(m[j], m[k]) + 1])
                     FOR j IN generate_series(1, k)] FOR k IN generate_series(1, len(m))]) AS site_pl
    FROM covered
)
SELECT cohort, chr, pos, sample_id, record_pos, dp,
       [coalesce(if(len(real_alts) = 0, dp, ad[1]), 0)]
           || [if(own = '<NON_REF>', 0, coalesce(ad[list_position(alts, own) + 1], 0)) FOR own IN own_alts] AS ad,
       if(list_count(site_pl) = len(site_pl), site_pl, NULL) AS pl
FROM mapped
