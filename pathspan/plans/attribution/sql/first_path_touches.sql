-- The touches of the paths that attribution counts, direct ones included.
SELECT * FROM ${attribution.all_touches}
WHERE path_id IN (SELECT row_ord FROM ${attribution.first_paths})
