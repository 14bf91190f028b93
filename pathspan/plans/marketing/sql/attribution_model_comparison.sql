WITH weighed AS (
    SELECT *, count(DISTINCT (source, medium, campaign)) OVER (PARTITION BY path_id) AS channels,
           count(*) OVER (PARTITION BY path_id, source, medium, campaign) AS repeats
    FROM ${attribution.kept_touches}
)
SELECT source, medium,
       count(*) FILTER (i = 1) AS first_touch, count(*) FILTER (i = n) AS last_touch,
       sum(1 / n) AS linear, sum(1 / channels / repeats) AS equal_channel,
       sum(numerator / denominator) AS position_based
FROM weighed
GROUP BY ALL
