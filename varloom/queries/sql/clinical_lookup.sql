-- uses: clinical_annotation, read_regions
SELECT c.* FROM clinical_annotation c
SEMI JOIN read_regions r ON region_set = 'lookup' AND r.chr = c.chr AND start_pos = pos
