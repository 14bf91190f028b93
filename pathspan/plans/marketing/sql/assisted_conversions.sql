WITH roles AS (
    SELECT DISTINCT path_id, value, source, medium, campaign, i = n AS closes
    FROM ${attribution.kept_touches}
)
SELECT source, medium, campaign, count(*) FILTER (closes) AS closed,
       count(*) FILTER (NOT closes) AS assisted,
       sum(if(closes, value, 0))::DECIMAL(22, 2) AS closed_value,
       sum(if(closes, 0, value))::DECIMAL(22, 2) AS assisted_value,
       assisted / nullif(closed, 0) AS assist_ratio
FROM roles
GROUP BY source, medium, campaign
