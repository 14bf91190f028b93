WITH ends AS (
    SELECT view_id, ga_date, min(fetched_at) AS earliest, max(fetched_at) AS latest
    FROM report_pages GROUP BY ALL
), compared AS (
    SELECT view_id, ga_date, transaction_id, source, medium, campaign,
           max(revenue_proportion) FILTER (fetched_at = earliest) AS old_proportion,
           max(revenue_proportion) FILTER (fetched_at = latest) AS new_proportion
    FROM ${attribution.fetch_credit} JOIN ends USING (view_id, ga_date)
    WHERE fetched_at IN (earliest, latest)
    GROUP BY ALL
)
SELECT *, CASE WHEN old_proportion IS NULL THEN 'inserted'
               WHEN new_proportion IS NULL THEN 'deleted'
               WHEN old_proportion = new_proportion THEN 'unchanged' ELSE 'updated' END AS action
FROM compared
