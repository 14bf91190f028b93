-- Needs a relation touches(path_id, touch_no, source, medium, campaign, ...). Removes the direct
-- touches of paths that have others, and gives each touch left its place i of n and its credit.
WITH flagged AS (
    SELECT *, source = '(direct)' AND medium = '(none)' AND campaign = '(unavailable)' AS direct
    FROM touches
), remaining AS (
    SELECT * FROM flagged QUALIFY NOT direct OR bool_and(direct) OVER (PARTITION BY path_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY path_id ORDER BY touch_no) AS i,
           count(*) OVER (PARTITION BY path_id) AS n
    FROM remaining
)
SELECT *,
       CASE WHEN n = 1 THEN 1 WHEN n = 2 THEN i + 2
            WHEN i = 1 THEN 3 * (n - 2) WHEN i = n THEN 4 * (n - 2) ELSE 3 END AS numerator,
       CASE n WHEN 1 THEN 1 WHEN 2 THEN 7 ELSE 10 * (n - 2) END AS denominator
FROM placed
