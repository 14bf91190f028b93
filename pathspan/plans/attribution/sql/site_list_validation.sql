WITH lines AS ${attribution.site_lines}
SELECT line_no, website, view_id, extra_fields,
       CASE WHEN replace(line_text, ' ', '') = '' THEN 'blank'
            WHEN view_id IS NULL THEN 'no_view_id'
            WHEN EXISTS (FROM lines o WHERE o.line_no < l.line_no AND o.view_id = l.view_id
                                        AND o.website = l.website) THEN 'repeat'
            WHEN EXISTS (FROM lines o WHERE o.line_no < l.line_no AND o.view_id = l.view_id)
                THEN 'view_reused'
            ELSE 'ok' END AS status
FROM lines l
