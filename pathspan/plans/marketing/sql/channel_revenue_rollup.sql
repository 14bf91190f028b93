SELECT website, (3 - bit_count(grouping(medium, source, campaign)))::INTEGER AS depth,
       medium, source, campaign, count(DISTINCT path_id) AS transactions,
       sum(revenue_proportion)::DECIMAL(20, 5) AS conversions,
       sum(revenue_proportion * value::DECIMAL(24, 2))::DECIMAL(30, 7) AS revenue
FROM ${attribution.path_shares}
GROUP BY website, ROLLUP (medium, source, campaign)
