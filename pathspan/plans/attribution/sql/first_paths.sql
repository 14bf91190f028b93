-- The first path of each transaction that has an id, per site and day.
SELECT * FROM conversion_paths
WHERE transaction_id <> '(not set)'
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY website, ga_date, transaction_id)
