-- Each channel's share of each path of the history.
SELECT path_id, value, ga_date, website, transaction_id, source, medium, campaign,
       ${attribution.rounded_share}::DECIMAL(6, 5) AS revenue_proportion
FROM ${attribution.kept_touches}
GROUP BY ALL
