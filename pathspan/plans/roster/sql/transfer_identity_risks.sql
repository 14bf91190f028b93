WITH judged AS (
    FROM ${roster.judged_rows} JOIN ${roster.inmate_identity_groups} USING (inmate_number)
), blocking AS (
    SELECT inmate_number, person_id FROM judged WHERE NOT listed AND (active OR undecided)
), qualifying AS (
    SELECT inmate_number, person_id FROM judged WHERE listed AND active EXCEPT FROM blocking
)
SELECT q.inmate_number, person_id, min(b.inmate_number) AS first_blocked_number,
       count(DISTINCT b.inmate_number) AS blocked_numbers, count(*) AS blocking_rows
FROM qualifying q JOIN blocking b USING (person_id)
GROUP BY ALL
