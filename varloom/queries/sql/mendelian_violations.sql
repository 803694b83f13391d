-- uses: judged_trios
SELECT * EXCLUDE (depths, is_explained) FROM judged_trios WHERE NOT is_explained
