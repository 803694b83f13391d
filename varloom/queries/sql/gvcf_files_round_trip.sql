SELECT DISTINCT * REPLACE (
    nullif(ref, '.') AS ref,
    if(list_count([nullif(a, '.') FOR a IN alts]) > 0, [nullif(a, '.') FOR a IN alts], NULL) AS alts,
    nullif(gt, '.') AS gt,
    if(list_count(ad) > 0, ad, NULL) AS ad,
    if(list_count(pl) > 0, pl, NULL) AS pl,
    if(list_count(sb) > 0, sb, NULL) AS sb
)
FROM gvcf_records
