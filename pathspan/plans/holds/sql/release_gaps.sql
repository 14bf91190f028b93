WITH closed AS (
    SELECT * REPLACE (
        coalesce(credit_release_dt, TIMESTAMP '2025-03-01 12:00:00') AS credit_release_dt)
    FROM custody_segments
), neighboured AS (
    SELECT *, lag(credit_release_dt) OVER w AS earlier, lead(credit_arrive_dt) OVER w AS later
    FROM closed
    WINDOW w AS (PARTITION BY booking_number
                 ORDER BY credit_arrive_dt NULLS FIRST, credit_release_dt, release_type NULLS FIRST)
)
SELECT if(booking_number IS NULL, NULL, earlier::DATE) AS previous_credit_released, booking_number,
       credit_arrive_dt::DATE AS credit_arrive_dt, credit_release_dt::DATE AS credit_release_dt,
       release_type, if(booking_number IS NULL, NULL, later::DATE) AS next_credit_arrived
FROM neighboured
WHERE lower(rtrim(release_type, ' ')) = 'temporary release'
