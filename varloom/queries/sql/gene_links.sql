SELECT nullif(split_part(line, chr(9), 1), '') AS gene_symbol, nullif(split_part(line, chr(9), 2), '') AS phenotype,
       nullif(split_part(line, chr(9), 3), '') AS inheritance
FROM (SELECT unnest(string_split_regex(body, '\r?\n')) AS line
      FROM stored_files WHERE starts_with(path, 'gene_disease/'))
WHERE NOT starts_with(line, '#')
