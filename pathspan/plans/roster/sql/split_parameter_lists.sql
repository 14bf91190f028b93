WITH lists AS (
    SELECT request_id, 'courts' AS list_name, courts AS text FROM report_requests
    UNION ALL
    SELECT request_id, 'locations', locations FROM report_requests
)
SELECT request_id, list_name, generate_subscripts(tokens, 1)::INTEGER AS id, unnest(tokens) AS data
FROM (SELECT *, coalesce(string_split(rtrim(text, ' '), ','), [NULL]) AS tokens FROM lists)
