-- uses: store_sites
SELECT s.chr, pos, ref, alt, transcript_id, gene_id, symbol, biotype,
       CASE WHEN transcript_id IS NULL THEN 'intergenic'
            WHEN ref_end < start_pos THEN if(strand = -1, 'downstream', 'upstream')
            WHEN pos > end_pos THEN if(strand = -1, 'upstream', 'downstream')
            ELSE 'overlap' END AS relation,
       CASE WHEN ref_end < start_pos THEN start_pos - ref_end
            WHEN pos > end_pos THEN pos - end_pos
            WHEN transcript_id IS NOT NULL THEN 0 END AS distance
FROM store_sites s
LEFT JOIN transcripts t ON t.chr = s.chr AND ref_end >= start_pos - 5000 AND pos <= end_pos + 5000
