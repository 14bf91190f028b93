WITH marked AS (
    SELECT *, readable AND page_id = min(page_id)
        OVER (PARTITION BY view_id, ga_date, fetched_at, readable, next_index) AS used
    FROM ${attribution.page_contents}
), running AS (
    SELECT *, sum(if(used, n_rows, 0)) OVER (PARTITION BY view_id, ga_date, fetched_at
                                             ORDER BY next_index NULLS LAST) AS rows_through
    FROM marked
)
SELECT view_id, ga_date, fetched_at, count(*) AS n_pages,
       count(*) FILTER (NOT readable) AS unreadable_pages,
       count(*) FILTER (readable AND NOT used) AS repeated_pages,
       coalesce(sum(n_rows) FILTER (used), 0)::BIGINT AS rows_found,
       max(total_results) FILTER (used) AS total_results,
       coalesce(bool_or(used AND next_index IS NULL)
                AND bool_and(NOT used OR next_index IS NULL OR next_index = rows_through + 1)
                AND sum(n_rows) FILTER (used) = max(total_results) FILTER (used), false) AS complete
FROM running
GROUP BY ALL
