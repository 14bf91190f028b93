WITH tokens AS (
    SELECT note_no, mentions_strict, unnest(string_split(clean_notes, ' ')) AS token
    FROM (SELECT *, row_number() OVER () AS note_no FROM ${holds.recognizance_notes})
)
SELECT translate(token, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS word,
       count(*) AS occurrences, count(DISTINCT note_no) AS n_notes,
       count(DISTINCT note_no) FILTER (mentions_strict) AS flagged_notes
FROM tokens
WHERE token <> ''
GROUP BY word
