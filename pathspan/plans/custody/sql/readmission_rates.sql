WITH periods AS (
    SELECT inmate_number, in_date AS started, out_date IS NULL AS is_open,
           coalesce(out_date, TIMESTAMP '2025-03-01 12:00:00') AS ended
    FROM stays WHERE inmate_number IS NOT NULL AND booking_number IS NOT NULL AND started <= ended
), openings AS (
    SELECT DISTINCT inmate_number, started FROM periods p
    WHERE NOT EXISTS (FROM periods o WHERE o.inmate_number = p.inmate_number
                                       AND o.started < p.started AND p.started <= o.ended)
), episodes AS (
    SELECT max(ended)::DATE AS released, bool_or(is_open) AS is_open,
           (lead(o.started) OVER (PARTITION BY o.inmate_number ORDER BY o.started))::DATE AS back
    FROM periods p ASOF JOIN openings o
      ON p.inmate_number = o.inmate_number AND p.started >= o.started
    GROUP BY o.inmate_number, o.started
)
SELECT date_trunc('month', released)::DATE AS month_start, count(*) AS releases,
       count(*) FILTER (back - released <= 30) AS back_30,
       count(*) FILTER (back - released <= 90) AS back_90,
       count(*) FILTER (back - released <= 365) AS back_365, back_90 / releases AS rate_90
FROM episodes
WHERE NOT is_open
GROUP BY month_start
