WITH marked AS (
    SELECT *, row_ord = min(row_ord) OVER (PARTITION BY website, transaction_id, ga_date) AS wins,
           ga_date = min(ga_date) OVER (PARTITION BY website, transaction_id) AS first_day
    FROM conversion_paths
    WHERE transaction_id <> '(not set)'
)
SELECT website, transaction_id, count(*) AS n_rows, count(DISTINCT ga_date) AS n_days,
       count(DISTINCT (source_path, medium_path, campaign_path)) AS n_paths,
       min(ga_date) AS first_date, min(row_ord) FILTER (first_day) AS first_row_ord,
       coalesce(sum(conversion_value) FILTER (wins AND NOT first_day), 0)::DECIMAL(22, 2)
           AS recounted_value
FROM marked
GROUP BY ALL
HAVING count(*) > 1
