-- The fields of each line of the site list.
SELECT line_no, line_text,
       string_split(line_text, ';')[1] AS website,
       nullif(string_split(line_text, ';')[2], '') AS view_id,
       greatest(len(string_split(line_text, ';')) - 2, 0)::INTEGER AS extra_fields
FROM site_list
