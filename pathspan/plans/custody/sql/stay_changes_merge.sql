WITH winners AS (
    SELECT DISTINCT ON (booking_number, offense_number) * FROM stay_changes
    ORDER BY booking_number, offense_number, changed_at DESC, change_id DESC
)
SELECT * FROM stays s
WHERE NOT EXISTS (FROM winners w WHERE w.booking_number = s.booking_number
                                   AND w.offense_number = s.offense_number)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_type) FROM winners WHERE change_type <> 'D'
