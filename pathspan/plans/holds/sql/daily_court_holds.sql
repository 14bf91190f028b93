WITH days AS (
    SELECT court, booking_day, count(DISTINCT inmate_number) AS inmates,
           count(DISTINCT inmate_number) FILTER (
               upper(rtrim(disposition, ' ')) = 'SEN' AND sentence_start_date <= booking_day
           ) AS sentenced
    FROM ${holds.strict_court_days}
    GROUP BY ALL
)
SELECT *, inmates - sentenced AS unsentenced,
       sum(inmates) OVER (PARTITION BY court ORDER BY booking_day
                          RANGE INTERVAL 29 DAYS PRECEDING) / 30 AS average_30_days
FROM days
