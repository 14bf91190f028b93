WITH judged AS ${roster.judged_rows}, verdicts AS (
    SELECT added_court,
           bool_or(located) AND bool_or(listed AND active)
               AND count(*) FILTER (NOT listed AND (active OR undecided)) = 0 AS before_adding,
           bool_or(located) AND bool_or((listed OR code = added_court) AND active)
               AND count(*) FILTER (NOT listed AND code <> added_court
                                    AND (active OR undecided)) = 0 AS after_adding
    FROM (SELECT DISTINCT code AS added_court FROM judged WHERE NOT listed AND code <> '')
    LEFT JOIN judged ON inmate_number IS NOT NULL
    GROUP BY added_court, inmate_number
)
SELECT added_court, count(*) FILTER (before_adding) AS movable_now,
       count(*) FILTER (after_adding) AS movable_after, movable_after - movable_now AS gained
FROM verdicts
GROUP BY added_court
