WITH labelled AS (
    SELECT inmate_number, coalesce(facility, '') AS facility, coalesce(code, '') AS court,
           CASE WHEN active THEN 'active' WHEN undecided THEN 'undecided'
                ELSE 'closed' END AS status
    FROM ${roster.judged_rows} WHERE inmate_number IS NOT NULL
)
SELECT facility, court, status, count(DISTINCT inmate_number) AS inmates, count(*) AS offense_rows
FROM labelled
GROUP BY CUBE (facility, court, status)
HAVING count(*) > 0
