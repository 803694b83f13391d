-- uses: read_regions
SELECT a.* FROM annotations a SEMI JOIN read_regions ON region_set = 'lookup' AND chr = chrom AND start_pos = pos
