-- Each booking's span, and the courts on its rows.
SELECT booking_number, bool_or(out_date IS NULL) AS is_open, min(in_date) AS started_at,
       if(is_open, TIMESTAMP '2025-03-01 12:00:00', max(out_date)) AS ended_at,
       started_at::DATE AS first_day, ended_at::DATE AS last_day,
       (last_day - first_day + 1)::INTEGER AS n_days,
       list(DISTINCT coalesce(upper(rtrim(court_code, ' ')), '')) AS courts
FROM stays
WHERE booking_number IS NOT NULL
GROUP BY booking_number
HAVING started_at <= ended_at
