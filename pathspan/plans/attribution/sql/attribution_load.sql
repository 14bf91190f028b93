SELECT ga_date, website, transaction_id, source, medium, campaign, revenue_proportion
FROM ${attribution.wanted_fetches}
JOIN ${attribution.fetch_credit} USING (view_id, ga_date, fetched_at)
