-- Each saved page with its parsed document, which is null if the page is unreadable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS any_json FROM report_pages
), checked AS (
    SELECT page_id, view_id, ga_date, fetched_at,
           CASE WHEN json_type(any_json) = 'OBJECT'
                 AND NOT list_contains(json_keys(any_json), 'error')
                 AND coalesce(json_type(any_json, '$.rows'), 'NULL') IN ('ARRAY', 'NULL')
                THEN any_json END AS document
    FROM parsed
)
SELECT *, document IS NOT NULL AS readable,
       TRY_CAST(regexp_extract(document ->> 'nextLink', '[?&]start-index=([0-9]+)(&|$)', 1)
                AS BIGINT) AS next_index,
       (document ->> 'totalResults')::BIGINT AS total_results,
       coalesce(json_array_length(document, '$.rows'), 0)::BIGINT AS n_rows
FROM checked
