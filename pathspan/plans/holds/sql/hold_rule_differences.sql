WITH both_sides AS (
    SELECT *, true AS coded FROM ${holds.hold_days_refresh}
    UNION ALL
    SELECT *, false FROM ${holds.hold_days_refresh_strict}
), days AS (
    SELECT coalesce(upper(rtrim(court_code, ' ')), '') AS court, inmate_number, booking_day,
           count(*) FILTER (coded) AS n_coded, count(*) FILTER (NOT coded) AS n_strict
    FROM both_sides GROUP BY ALL
)
SELECT court, date_trunc('month', booking_day)::DATE AS month_start,
       sum(n_coded)::BIGINT AS coded_rows, sum(n_strict)::BIGINT AS strict_rows,
       count(inmate_number) FILTER (n_coded > 0) AS coded_days,
       count(inmate_number) FILTER (n_strict > 0) AS strict_days,
       count(DISTINCT inmate_number) FILTER (n_coded = 0 OR n_strict = 0) AS inmates_affected
FROM days
GROUP BY ALL
