-- uses: read_regions
SELECT c.* FROM benchmark_calls c
SEMI JOIN read_regions r ON region_set = 'confident' AND r.chr = c.chr AND pos BETWEEN start_pos AND end_pos
