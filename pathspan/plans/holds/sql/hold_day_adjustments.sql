WITH signed AS (
    SELECT *, 1 AS sign FROM ${holds.hold_days_incremental}
    UNION ALL
    SELECT *, -1 FROM ${holds.hold_days_refresh}
), per_booking AS (
    SELECT coalesce(upper(rtrim(court_code, ' ')), '') AS court,
           date_trunc('month', booking_day)::DATE AS month_start, booking_number, sum(sign) AS net
    FROM signed GROUP BY ALL
)
SELECT court, month_start, count(*) AS bookings, sum(if(net > 0, net, 0))::BIGINT AS rows_added,
       sum(if(net < 0, -net, 0))::BIGINT AS rows_removed, sum(net)::BIGINT AS net_rows
FROM per_booking
WHERE net <> 0
GROUP BY ALL
