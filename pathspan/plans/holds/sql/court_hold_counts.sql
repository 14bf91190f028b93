WITH held AS (
    SELECT *, upper(rtrim(court_code, ' ')) AS code FROM ${holds.hold_days_refresh}
    WHERE inmate_number IS NOT NULL AND year(booking_day) = 2024
      AND code IN ('DST1', 'DST2', 'MUN01', 'MUN12')
)
SELECT court, count(DISTINCT inmate_number) AS inmates, count(DISTINCT booking_number) AS bookings,
       count(DISTINCT (inmate_number, booking_day)) FILTER (code IS NOT NULL) AS inmate_days
FROM (SELECT unnest(['DST1', 'DST2', 'MUN01', 'MUN12', 'ALL']) AS court)
LEFT JOIN held ON court IN (code, 'ALL')
GROUP BY court
