-- Every base of every transcript, numbered in reading direction. A part is an exon or an intron.
WITH bases AS (
    SELECT transcript_id, chr, strand, cds_start, cds_end, len(exons) AS n_exons,
           unnest(generate_series(start_pos, end_pos)) AS base_pos
    FROM transcripts
), exon_bases AS (
    SELECT transcript_id, exon_index, unnest(generate_series(exon.start_pos, exon.end_pos)) AS base_pos
    FROM (SELECT transcript_id, generate_subscripts(exons, 1) AS exon_index, unnest(exons) AS exon FROM transcripts)
), marked AS (
    SELECT *, base_pos * strand AS step, exon_index IS NOT NULL AS exonic,
           CASE WHEN cds_start IS NULL OR cds_end IS NULL THEN 'non_coding'
                WHEN base_pos BETWEEN cds_start AND cds_end THEN 'coding'
                WHEN (base_pos < cds_start) = (strand = 1) THEN 'leader' ELSE 'trailer' END AS zone
    FROM bases LEFT JOIN exon_bases USING (transcript_id, base_pos)
), numbered AS (
    SELECT *, max(if(strand = 1, exon_index, n_exons + 1 - exon_index)) OVER so_far AS part,
           if(exonic, count(*) FILTER (exonic) OVER so_far, NULL) AS cdna,
           row_number() OVER (PARTITION BY transcript_id, exonic, zone ORDER BY step) AS in_zone,
           count(*) OVER (PARTITION BY transcript_id, exonic, zone) AS zone_size
    FROM marked
    WINDOW so_far AS (PARTITION BY transcript_id ORDER BY step)
)
SELECT transcript_id, chr, strand, base_pos, step, n_exons, exonic, zone, part, cdna,
       if(exonic AND zone = 'coding', in_zone, NULL) AS cds,
       if(exonic, CASE zone WHEN 'leader' THEN (in_zone - zone_size - 1)::VARCHAR
                            WHEN 'trailer' THEN '*' || in_zone ELSE in_zone::VARCHAR END, NULL) AS exon_place,
       step - min(step) OVER same_part + 1 AS from_start, max(step) OVER same_part - step + 1 AS from_end
FROM numbered
WINDOW same_part AS (PARTITION BY transcript_id, exonic, part)
