-- The latest fetch of each day in the load, once per line of the site list.
SELECT website, view_id, ga_date, max(fetched_at) AS fetched_at
FROM ${attribution.site_lines} JOIN report_pages USING (view_id)
WHERE ga_date BETWEEN DATE '2025-02-15' AND DATE '2025-02-28'
GROUP BY line_no, website, view_id, ga_date
