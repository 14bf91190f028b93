WITH runs AS (
    SELECT *, booking_day - dense_rank() OVER (PARTITION BY inmate_number, court
                                               ORDER BY booking_day)::INTEGER AS run
    FROM ${holds.strict_court_days}
)
SELECT inmate_number, court,
       row_number() OVER (PARTITION BY inmate_number, court ORDER BY run)::INTEGER AS spell_no,
       min(booking_day) AS first_day, max(booking_day) AS last_day,
       count(DISTINCT booking_day) AS n_days, count(DISTINCT booking_number) AS bookings
FROM runs
GROUP BY inmate_number, court, run
