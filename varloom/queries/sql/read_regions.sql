WITH lines AS (
    SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT path, string_split_regex(body, '\r?\n') AS lines FROM stored_files)
    WHERE starts_with(path, 'regions/') AND (ends_with(path, '.bed') OR ends_with(path, '.pos'))
), parsed AS (
    SELECT path, line_no, split_part(path, '/', 2) AS region_set, split_part(line, chr(9), 1) AS chr,
           [if(regexp_full_match(f, '\d{1,18}'), try_cast(f AS BIGINT), NULL) FOR f IN string_split(line, chr(9))] AS n,
           if(ends_with(path, '.bed'), n[2] + 1, n[2]) AS start_pos,
           if(ends_with(path, '.bed'), n[3], n[2]) AS end_pos
    FROM lines
    WHERE NOT regexp_matches(line, '^(#|track|browser)')
)
SELECT * EXCLUDE (n) FROM parsed WHERE chr <> '' AND start_pos BETWEEN 1 AND end_pos
