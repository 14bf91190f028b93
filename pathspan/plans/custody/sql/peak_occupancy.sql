WITH periods AS (
    SELECT booking_number, credit_arrive_dt AS arrived,
           coalesce(credit_release_dt, TIMESTAMP '2025-03-01 12:00:00') AS released
    FROM custody_segments WHERE booking_number IS NOT NULL AND arrived < released
), instants AS (
    SELECT arrived AS instant FROM periods
    UNION
    SELECT unnest(generate_series(min(arrived)::DATE, max(released), INTERVAL 1 DAY)) FROM periods
), counted AS (
    SELECT instant, count(DISTINCT booking_number) AS inside
    FROM instants JOIN periods ON arrived <= instant AND instant < released
    GROUP BY instant
)
SELECT instant::DATE AS census_date,
       coalesce(max(inside) FILTER (instant = instant::DATE), 0) AS at_midnight,
       max(inside) AS peak, first(instant ORDER BY inside DESC, instant) AS peak_at
FROM counted
GROUP BY census_date
