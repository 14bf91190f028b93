WITH grid AS (
    SELECT website, view_id, DATE '2025-02-15' + unnest(range(14))::INTEGER AS ga_date
    FROM (SELECT DISTINCT website, view_id FROM ${attribution.site_lines} WHERE view_id IS NOT NULL)
), saved AS (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY view_id, ga_date) AS latest
    FROM ${attribution.page_contents}
), counted AS (
    SELECT website, view_id, ga_date, count(DISTINCT fetched_at) AS fetches,
           count(*) FILTER (latest) AS n_pages,
           coalesce(sum(n_rows) FILTER (latest), 0)::BIGINT AS n_rows,
           count(*) FILTER (latest AND NOT readable) AS unreadable
    FROM grid LEFT JOIN saved USING (view_id, ga_date)
    GROUP BY ALL
)
SELECT * EXCLUDE (unreadable),
       CASE WHEN fetches = 0 THEN 'missing' WHEN unreadable > 0 THEN 'damaged'
            WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM counted
