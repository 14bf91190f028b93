WITH placed AS (
    SELECT true AS direct_removed, medium, value, i, n FROM ${attribution.kept_touches}
    UNION ALL
    SELECT false, medium, value, touch_no, count(*) OVER (PARTITION BY path_id)
    FROM ${attribution.first_path_touches}
), credited AS (
    SELECT *, CASE WHEN n = 1 THEN 1 WHEN n = 2 THEN if(i = 1, w[1], w[3]) / (w[1] + w[3])
                   WHEN i = 1 THEN w[1] / 100 WHEN i = n THEN w[3] / 100
                   ELSE w[2] / 100 / (n - 2) END AS credit
    FROM (SELECT *, unnest([[30, 30, 40], [40, 20, 40], [50, 30, 20], [20, 60, 20], [10, 30, 60]])
                    AS w
          FROM placed)
)
SELECT array_to_string(w, '-') AS weights, direct_removed, medium, sum(credit) AS conversions,
       sum(credit * value) AS revenue
FROM credited
GROUP BY ALL
