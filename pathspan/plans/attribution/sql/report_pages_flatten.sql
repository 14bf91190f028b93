SELECT * REPLACE (
    coalesce(rtrim(array_to_string(source_path, ' > '), ' >'), '') AS source_path,
    coalesce(rtrim(array_to_string(medium_path, ' > '), ' >'), '') AS medium_path,
    coalesce(rtrim(array_to_string(campaign_path, ' > '), ' >'), '') AS campaign_path
)
FROM ${attribution.page_rows}
