-- uses: coding_edits
WITH shifted AS (
    SELECT *, abs(length(edited) - length(original)) AS n, least(length(edited), length(original)) AS shorter,
           coalesce(list_position([p[1] = p[2]
                                   FOR p IN list_zip(string_split(original, ''), string_split(edited, ''), true)],
                                  false) - 1, shorter) AS kept,
           substr(edited, kept + 1, n) AS inserted
    FROM coding_edits
    WHERE starts_with(ref, alt) OR starts_with(alt, ref)
)
SELECT chr, pos, ref, alt, transcript_id, transcript_id || ':c.' || CASE
           WHEN NOT inserts THEN (kept + 1) || if(n > 1, '_' || (kept + n), '') || 'del'
           WHEN ends_with(left(original, kept), inserted) THEN if(n > 1, (kept - n + 1) || '_', '') || kept || 'dup'
           ELSE kept || '_' || if(kept = length(original), '*1', (kept + 1)::VARCHAR) || 'ins' || inserted
       END AS hgvsc
FROM shifted
