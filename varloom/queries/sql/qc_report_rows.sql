WITH files AS (
    SELECT path, modified_at, list_filter(string_split_regex(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM stored_files
    WHERE starts_with(path, 'qc/') AND ends_with(path, '.qc_summary.tsv')
), lines AS (
    SELECT path, modified_at, string_split(lines[1], chr(9)) AS names,
           generate_subscripts(lines, 1) AS row_no, string_split(unnest(lines), chr(9)) AS cells
    FROM files
), texts AS (
    SELECT path, modified_at, row_no,
           cells[list_position(names, 'sample_id')] AS sample_id,
           [cells[list_position(names, 'mean_coverage')],
            regexp_replace(cells[list_position(names, 'mapping_rate')], '%$', ''),
            cells[list_position(names, 'tstv_ratio')]] AS metrics,
           cells[list_position(names, 'n_variants')] AS n_variants,
           lower(cells[list_position(names, 'qc_status')]) AS qc_status,
           cells[list_position(names, 'fail_reasons')] AS fail_reasons,
           [if(regexp_full_match(m, '[-+.0-9eE]+') AND isfinite(try_cast(m AS DOUBLE)), try_cast(m AS DOUBLE), NULL)
            FOR m IN metrics] AS numbers
    FROM lines
    WHERE row_no > 1
)
SELECT path, modified_at, row_no, nullif(sample_id, '') AS sample_id,
       numbers[1] AS mean_coverage, numbers[2] AS mapping_rate, numbers[3] AS tstv_ratio,
       if(regexp_full_match(n_variants, '[-+]?\d+'), try_cast(n_variants AS BIGINT), NULL) AS n_variants,
       if(qc_status IN ('true', 'false'), qc_status = 'true', NULL) AS qc_status,
       nullif(fail_reasons, '') AS fail_reasons
FROM texts
