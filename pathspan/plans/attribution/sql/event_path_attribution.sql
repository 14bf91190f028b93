WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY user_id, ts, event_id, event_type) AS touch_no
    FROM (SELECT DISTINCT user_id, ts, event_id, event_type FROM events
          WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)
), purchases AS (
    SELECT touch_no AS path_id, user_id, event_id, ts FROM ordered WHERE event_type = 'purchase'
), assigned AS (
    SELECT p.path_id, e.touch_no, e.event_type
    FROM ordered e ASOF JOIN purchases p ON e.user_id = p.user_id AND e.touch_no < p.path_id
    WHERE e.event_type <> 'purchase'
), touches AS (
    SELECT *, coalesce(event_type, '(direct)') AS source, '' AS medium, '' AS campaign
    FROM purchases LEFT JOIN assigned USING (path_id)
)
SELECT user_id, event_id, ts, source AS channel, count(*) AS touches,
       ${attribution.rounded_share}::DECIMAL(6, 5) AS revenue_proportion
FROM ${attribution.without_direct}
GROUP BY ALL
