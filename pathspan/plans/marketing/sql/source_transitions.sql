WITH touches AS ${attribution.first_path_touches}, steps AS (
    SELECT coalesce(a.path_id, b.path_id) AS path_id, a.source AS from_source, b.source AS to_source
    FROM touches a FULL JOIN touches b ON a.path_id = b.path_id AND a.touch_no + 1 = b.touch_no
)
SELECT CASE WHEN from_source IS NULL THEN 'start' WHEN to_source IS NULL THEN 'conversion'
            ELSE 'next' END AS step_kind,
       from_source, to_source, count(*) AS n_steps, count(DISTINCT path_id) AS n_paths,
       count(*) / sum(count(*)) OVER (PARTITION BY from_source) AS probability
FROM steps
GROUP BY from_source, to_source
