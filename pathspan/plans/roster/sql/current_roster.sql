WITH judged AS ${roster.judged_rows}
SELECT * EXCLUDE (code, facility, listed, located, sentenced, active, undecided),
       dense_rank() OVER (ORDER BY lower(rtrim(last_nm, ' ')) NULLS FIRST,
                                   lower(rtrim(first_nm, ' ')) NULLS FIRST,
                                   lower(rtrim(mid_nm, ' ')) NULLS FIRST,
                                   inmate_number) AS sort_rank
FROM judged
WHERE located AND inmate_number IN (
    SELECT inmate_number FROM judged WHERE listed AND active
    EXCEPT
    SELECT inmate_number FROM judged WHERE NOT listed AND (active OR undecided))
