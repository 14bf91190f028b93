-- Every touch of every row of the path history.
SELECT row_ord AS path_id, website, ga_date, transaction_id, coalesce(conversion_value, 0) AS value,
       touch_no, coalesce(source_path[touch_no], '') AS source,
       coalesce(medium_path[touch_no], '') AS medium,
       coalesce(campaign_path[touch_no], '') AS campaign
FROM (SELECT *, generate_subscripts(source_path, 1) AS touch_no FROM conversion_paths)
WHERE touch_no <= len(medium_path) AND touch_no <= len(campaign_path)
