SELECT array_to_string([coalesce(n, '') FOR n IN source_path], ' > ') AS route,
       count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM conversion_paths
WHERE len(source_path) > 0
GROUP BY route
QUALIFY 500 * approx_count >= n_total
