WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS paths
    FROM (SELECT DISTINCT path_id, source FROM ${attribution.kept_touches})
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS paths_both, a.paths AS paths_a,
       b.paths AS paths_b,
       count(*) * (SELECT count(DISTINCT path_id) FROM members) / (a.paths * b.paths) AS lift
FROM members a JOIN members b ON a.path_id = b.path_id AND a.source < b.source
GROUP BY a.source, b.source, a.paths, b.paths
HAVING count(*) >= 5
