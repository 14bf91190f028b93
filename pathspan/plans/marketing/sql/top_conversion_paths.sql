WITH changes AS (
    SELECT * FROM ${attribution.first_path_touches}
    QUALIFY medium IS DISTINCT FROM lag(medium) OVER (PARTITION BY path_id ORDER BY touch_no)
), routes AS (
    SELECT website, route, count(*) AS conversions, sum(value)::DECIMAL(22, 2) AS revenue
    FROM (SELECT website, value, string_agg(medium, ' > ' ORDER BY touch_no) AS route
          FROM changes GROUP BY path_id, website, value)
    GROUP BY ALL
)
SELECT website,
       row_number() OVER (PARTITION BY website
                          ORDER BY conversions DESC, revenue DESC, route)::INTEGER AS place,
       route, conversions, revenue,
       conversions / sum(conversions) OVER (PARTITION BY website) AS site_share
FROM routes
QUALIFY place <= 10
