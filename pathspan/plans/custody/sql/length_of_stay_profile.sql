SELECT court, year(last_day)::INTEGER AS release_year, count(*) AS bookings,
       avg(n_days) AS mean_days,
       list(n_days ORDER BY n_days)[(count(*) + 1) // 2] AS median_days,
       list(n_days ORDER BY n_days)[(9 * count(*) + 9) // 10] AS p90_days, max(n_days) AS max_days
FROM (SELECT *, unnest(courts) AS court FROM ${custody.bookings})
WHERE NOT is_open
GROUP BY court, release_year
