WITH lengths AS (
    SELECT court, n_days, count(*) AS n, count(*) FILTER (is_open) AS still_open
    FROM (SELECT *, unnest(courts) AS court FROM ${custody.bookings})
    GROUP BY ALL
), risks AS (
    SELECT court, n_days,
           (SELECT sum(n) FROM lengths o WHERE o.court = l.court AND o.n_days >= l.n_days)::BIGINT
               AS at_risk,
           n - still_open AS released, still_open
    FROM lengths l
)
SELECT *, product(1 - released / at_risk) OVER (PARTITION BY court ORDER BY n_days) AS survival
FROM risks
