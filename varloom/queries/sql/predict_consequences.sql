-- uses: overlap_transcripts, coding_change
WITH touched AS (
    SELECT chr, pos, ref, alt, transcript_id,
           bool_or(NOT exonic AND from_start <= 2) AS donor,
           bool_or(NOT exonic AND from_end <= 2) AS acceptor,
           bool_or(if(exonic, from_start <= 3 AND part > 1 OR from_end <= 3 AND part < n_exons,
                      from_start BETWEEN 3 AND 8 OR from_end BETWEEN 3 AND 8)) AS region,
           bool_or(NOT exonic AND from_start > 2 AND from_end > 2) AS inner_intron,
           list(zone) FILTER (exonic) AS zones, min(cds) AS first_cds
    FROM span_bases
    GROUP BY ALL
), coded AS (
    SELECT *, string_split(amino_acids, '/')[1] AS was, string_split(amino_acids, '/')[-1] AS now,
           length(alt) - length(ref) AS growth
    FROM touched LEFT JOIN coding_change USING (chr, pos, ref, alt, transcript_id)
), inside AS (
    SELECT chr, pos, ref, alt, transcript_id, concat_ws('&',
        if(donor, 'splice_donor_variant', NULL),
        if(acceptor, 'splice_acceptor_variant', NULL),
        CASE WHEN was IS NULL THEN if(list_contains(zones, 'coding'), 'coding_sequence_variant', NULL)
             WHEN growth % 3 <> 0 THEN 'frameshift_variant'
             WHEN first_cds <= 3 AND now[1] <> 'M' THEN 'start_lost'
             WHEN contains(now, '*') > contains(was, '*') THEN 'stop_gained'
             WHEN contains(now, '*') < contains(was, '*') THEN 'stop_lost'
             WHEN growth > 0 THEN 'inframe_insertion'
             WHEN growth < 0 THEN 'inframe_deletion'
             WHEN was <> now THEN 'missense_variant'
             ELSE 'synonymous_variant' END,
        if(region, 'splice_region_variant', NULL),
        if(list_contains(zones, 'leader'), '5_prime_UTR_variant', NULL),
        if(list_contains(zones, 'trailer'), '3_prime_UTR_variant', NULL),
        if(list_contains(zones, 'non_coding'), 'non_coding_transcript_exon_variant', NULL),
        if(inner_intron, 'intron_variant', NULL)) AS terms
    FROM coded
)
SELECT chr, pos, ref, alt, transcript_id,
       CASE WHEN transcript_id IS NULL THEN 'intergenic_variant'
            WHEN terms IS NOT NULL THEN terms
            WHEN if(strand = -1, span_end > end_pos, span_start < start_pos) THEN 'upstream_gene_variant'
            ELSE 'downstream_gene_variant' END AS consequence
FROM overlap_transcripts
JOIN store_sites USING (chr, pos, ref, alt)
LEFT JOIN inside USING (chr, pos, ref, alt, transcript_id)
LEFT JOIN (SELECT transcript_id, strand, start_pos, end_pos FROM transcripts) USING (transcript_id)
