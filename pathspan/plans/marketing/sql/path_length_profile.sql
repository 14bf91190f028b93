WITH lengths AS (
    SELECT website, n::INTEGER AS path_length, count(*) AS conversions,
           sum(value)::DECIMAL(22, 2) AS revenue, count(*) FILTER (direct) AS all_direct,
           sum(full_length - n)::BIGINT AS direct_removed
    FROM ${attribution.kept_touches}
    JOIN (SELECT path_id, count(*) AS full_length FROM ${attribution.all_touches} GROUP BY path_id)
        USING (path_id)
    WHERE i = 1
    GROUP BY ALL
)
SELECT *, sum(conversions) OVER (PARTITION BY website ORDER BY path_length)
          / sum(conversions) OVER (PARTITION BY website) AS cumulative_share
FROM lengths
