WITH days AS (
    SELECT website, ga_date, count(*) AS conversions, count(*) FILTER (direct) AS all_direct
    FROM ${attribution.kept_touches} WHERE i = 1 GROUP BY ALL
), compared AS (
    SELECT d.website, d.ga_date, d.conversions, d.all_direct,
           coalesce(sum(b.conversions), 0)::BIGINT AS base_conversions,
           coalesce(sum(b.all_direct), 0)::BIGINT AS base_all_direct
    FROM days d LEFT JOIN days b ON d.website = b.website AND d.ga_date - b.ga_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, conversions >= 3 AND base_conversions >= 20
          AND 2 * all_direct * base_conversions
              >= conversions * (base_conversions + 2 * base_all_direct) AS alert
FROM compared
