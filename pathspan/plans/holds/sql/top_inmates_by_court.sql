WITH inmates AS (
    SELECT court, inmate_number, count(DISTINCT booking_day) AS hold_days,
           count(DISTINCT booking_number) AS bookings
    FROM ${holds.strict_court_days}
    GROUP BY ALL
)
SELECT court, (row_number() OVER w)::INTEGER AS place, inmate_number, hold_days, bookings,
       sum(hold_days) OVER w / sum(hold_days) OVER (PARTITION BY court) AS cumulative_share
FROM inmates
WINDOW w AS (PARTITION BY court ORDER BY hold_days DESC, inmate_number)
QUALIFY place <= 20
