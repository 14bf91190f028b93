WITH touches AS ${attribution.all_touches}
SELECT path_id AS row_ord, touch_no::INTEGER AS touch_no,
       t.source || '/' || t.medium || '/' || t.campaign AS channel_key,
       t.source = '(direct)' AND t.medium = '(none)' AND t.campaign = '(unavailable)' AS is_direct,
       i::INTEGER AS kept_no,
       CASE WHEN i IS NULL THEN 'removed' WHEN n = 1 THEN 'only' WHEN i = 1 THEN 'first'
            WHEN i = n THEN 'last' ELSE 'middle' END AS touch_role
FROM touches t LEFT JOIN ${attribution.without_direct} USING (path_id, touch_no)
