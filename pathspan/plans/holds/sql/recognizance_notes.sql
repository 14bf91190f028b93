SELECT booking_number, offense_number,
       regexp_replace(offense_notes, '[\r\n]', ' ', 'g') AS clean_notes,
       mentions AND upper(offense_notes) NOT IN ('PR', 'P/R') AS mentions_coded,
       mentions AS mentions_strict
FROM (SELECT *, coalesce(regexp_matches(offense_notes, '(^|[^A-Za-z])[Pp]/?[Rr]([^A-Za-z]|$)'),
                         false) AS mentions
      FROM stays)
