-- Each channel's share of each transaction, for every fetch on its own.
WITH firsts AS (
    SELECT * FROM ${attribution.page_rows}
    WHERE transaction_id <> '(not set)'
    QUALIFY row_in_fetch = min(row_in_fetch)
        OVER (PARTITION BY view_id, ga_date, fetched_at, transaction_id)
), touches AS (
    SELECT [page_id, row_in_page] AS path_id, view_id, ga_date, fetched_at, transaction_id,
           touch_no, source_path[touch_no] AS source, medium_path[touch_no] AS medium,
           campaign_path[touch_no] AS campaign
    FROM (SELECT *, generate_subscripts(source_path, 1) AS touch_no FROM firsts)
    WHERE touch_no <= len(medium_path) AND touch_no <= len(campaign_path)
)
SELECT view_id, ga_date, fetched_at, transaction_id, source, medium, campaign,
       ${attribution.rounded_share}::DECIMAL(6, 5) AS revenue_proportion
FROM ${attribution.without_direct}
GROUP BY ALL
