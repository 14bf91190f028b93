WITH per_case AS (
    SELECT coalesce(upper(rtrim(court_code, ' ')), '') AS court, min(in_date)::DATE AS opened,
           bool_and(coalesce(trim(disposition, ' '), '') = '') AS is_undecided,
           min(date_of_dispo)::DATE - opened AS elapsed,
           CASE WHEN NOT is_undecided AND elapsed >= 0 THEN elapsed END AS duration
    FROM stays
    WHERE booking_number IS NOT NULL AND offense_number IS NOT NULL
    GROUP BY court, booking_number, offense_number
    HAVING opened IS NOT NULL
)
SELECT court, count(*) AS cases, count(*) FILTER (is_undecided) AS undecided,
       count(*) FILTER (is_undecided AND DATE '2025-03-01' - opened > 90) AS undecided_over_90,
       count(duration) AS timed, avg(duration) AS mean_days,
       list(duration ORDER BY duration NULLS LAST)[(timed + 1) // 2]::INTEGER AS median_days
FROM per_case
GROUP BY court
