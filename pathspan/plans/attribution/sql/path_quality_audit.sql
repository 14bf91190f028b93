WITH lists AS (
    SELECT *, coalesce(source_path, []) AS s, coalesce(medium_path, []) AS m,
           coalesce(campaign_path, []) AS c
    FROM conversion_paths
), faults AS (
    SELECT website,
           transaction_id IS NULL OR transaction_id = '(not set)' AS unset_id,
           len(s) = 0 OR len(m) = 0 OR len(c) = 0 AS no_touches,
           len(s) <> len(m) OR len(m) <> len(c) AS uneven_lists,
           len([1 FOR n IN s || m || c IF coalesce(n, '') = '']) > 0 AS empty_node,
           len([1 FOR n IN s || m || c IF regexp_matches(n, '[/>]')]) > 0 AS separator_in_node,
           len([1 FOR n IN s || m || c IF n <> trim(n, ' ')]) > 0 AS padded_node,
           conversion_value IS NULL OR conversion_value < 0 AS bad_value
    FROM lists
)
SELECT website, count(*) AS n_rows, count_if(COLUMNS(* EXCLUDE (website)))::BIGINT,
       count(*) FILTER (NOT (unset_id OR no_touches OR uneven_lists OR empty_node
                             OR separator_in_node OR padded_node OR bad_value)) AS clean
FROM faults
GROUP BY website
