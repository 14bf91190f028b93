-- Every row of every readable page, with its three node lists.
WITH entries AS (
    SELECT page_id, view_id, ga_date, fetched_at, next_index,
           unnest(json_extract(document, '$.rows[*]')) AS cells,
           unnest(range(1, n_rows + 1))::INTEGER AS row_in_page
    FROM ${attribution.page_contents}
)
SELECT page_id, row_in_page, view_id, ga_date, fetched_at,
       row_number() OVER (PARTITION BY view_id, ga_date, fetched_at
                          ORDER BY next_index NULLS LAST, page_id, row_in_page) AS row_in_fetch,
       [coalesce(n ->> 'nodeValue', '')
        FOR n IN json_extract(cells, '$[0].conversionPathValue[*]')] AS source_path,
       [coalesce(n ->> 'nodeValue', '')
        FOR n IN json_extract(cells, '$[1].conversionPathValue[*]')] AS medium_path,
       [coalesce(n ->> 'nodeValue', '')
        FOR n IN json_extract(cells, '$[2].conversionPathValue[*]')] AS campaign_path,
       cells ->> '$[3].primitiveValue' AS transaction_id,
       TRY_CAST(cells ->> '$[4].primitiveValue' AS DECIMAL(12, 2)) AS conversion_value
FROM entries
