SELECT usual_spelling, count(DISTINCT campaign) AS spellings,
       sum(numerator / denominator) AS conversions, sum(numerator / denominator * value) AS revenue,
       sum(if(campaign = usual_spelling, 0, numerator / denominator)) AS variant_conversions
FROM ${attribution.kept_touches} JOIN ${marketing.campaign_spelling_groups} USING (campaign)
GROUP BY usual_spelling
