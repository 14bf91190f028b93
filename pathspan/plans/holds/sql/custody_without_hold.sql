WITH held AS MATERIALIZED (
    SELECT DISTINCT inmate_number, booking_day FROM ${holds.hold_days_refresh_strict}
), unheld AS (
    SELECT inmate_number, booking_day FROM ${holds.judged_days}
    WHERE inmate_number IS NOT NULL AND NOT released
    EXCEPT FROM held
), runs AS (
    SELECT inmate_number, min(booking_day) AS first_day, max(booking_day) AS last_day,
           count(*) AS n_days
    FROM (SELECT *, booking_day - row_number() OVER (PARTITION BY inmate_number
                                                     ORDER BY booking_day)::INTEGER AS run
          FROM unheld)
    GROUP BY inmate_number, run
)
SELECT *,
       (SELECT max(booking_day) FROM held h
        WHERE h.inmate_number = r.inmate_number AND booking_day < first_day) AS last_held_day,
       (SELECT min(booking_day) FROM held h
        WHERE h.inmate_number = r.inmate_number AND booking_day > last_day) AS next_held_day,
       DATE '2025-03-01' BETWEEN first_day AND last_day AS at_clock
FROM runs r
