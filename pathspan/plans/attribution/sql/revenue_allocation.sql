WITH channels AS (
    SELECT path_id, value, source, medium, campaign, denominator,
           (abs(value) * 100)::HUGEINT AS cents, sum(numerator) AS numerator, min(i) AS first_place
    FROM ${attribution.kept_touches}
    GROUP BY ALL
), ranked AS (
    SELECT *, cents * numerator // denominator AS whole,
           row_number() OVER (PARTITION BY path_id
                              ORDER BY cents * numerator % denominator DESC, first_place) AS claim
    FROM channels
)
SELECT path_id AS row_ord, source, medium, campaign,
       ((whole + (claim <= cents - sum(whole) OVER (PARTITION BY path_id))::INTEGER)::BIGINT
        * sign(value) * 0.01)::DECIMAL(12, 2) AS amount
FROM ranked
