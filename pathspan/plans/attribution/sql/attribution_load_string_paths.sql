WITH strings AS (
    SELECT [page_id, row_in_page] AS path_id, view_id, ga_date, fetched_at, row_in_fetch,
           if(transaction_id = '/', '', transaction_id) AS transaction_id,
           string_split(if(source_path = '/', '', source_path), ' > ') AS sources,
           string_split(if(medium_path = '/', '', medium_path), ' > ') AS mediums,
           string_split(if(campaign_path = '/', '', campaign_path), ' > ') AS campaigns
    FROM ${attribution.report_pages_flatten}
), firsts AS (
    SELECT * FROM strings
    WHERE transaction_id <> '(not set)'
    QUALIFY row_in_fetch = min(row_in_fetch)
        OVER (PARTITION BY view_id, ga_date, fetched_at, transaction_id)
), touches AS (
    SELECT path_id, view_id, ga_date, fetched_at, transaction_id, touch_no,
           sources[touch_no] AS source, mediums[touch_no] AS medium, campaigns[touch_no] AS campaign
    FROM (SELECT *, generate_subscripts(sources, 1) AS touch_no FROM firsts)
    WHERE touch_no <= len(mediums) AND touch_no <= len(campaigns)
), shares AS (
    SELECT view_id, ga_date, fetched_at, transaction_id,
           source || '/' || medium || '/' || campaign AS channel_key,
           ${attribution.rounded_share}::DECIMAL(6, 5) AS revenue_proportion
    FROM ${attribution.without_direct}
    GROUP BY ALL
)
SELECT ga_date, website, transaction_id, split_part(channel_key, '/', 1) AS source,
       split_part(channel_key, '/', 2) AS medium, split_part(channel_key, '/', 3) AS campaign,
       revenue_proportion
FROM ${attribution.wanted_fetches} JOIN shares USING (view_id, ga_date, fetched_at)
