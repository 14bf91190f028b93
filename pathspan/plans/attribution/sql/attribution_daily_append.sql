SELECT ga_date, website, count(*) AS n_rows, count(DISTINCT transaction_id) AS transactions,
       sum(revenue_proportion)::DECIMAL(20, 5) AS credit,
       count(*) FILTER (ga_date = DATE '2025-02-28') AS rows_added
FROM ${attribution.attribution_load}
GROUP BY ga_date, website
