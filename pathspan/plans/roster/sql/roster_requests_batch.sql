WITH asked AS (
    SELECT request_id, requested_at,
           [upper(rtrim(t, ' ')) FOR t IN string_split(courts, ',')] AS courts,
           [upper(rtrim(t, ' ')) FOR t IN string_split(locations, ',')] AS locations
    FROM report_requests WHERE report_kind = 'roster'
), paired AS (
    SELECT request_id, inmate_number, scheduled_cmp_dt, undecided,
           sentenced AND scheduled_cmp_dt >= requested_at AS serving,
           list_contains(courts, code) AS chosen, list_contains(locations, facility) AS here
    FROM asked JOIN ${roster.judged_rows} ON inmate_number IS NOT NULL
)
SELECT request_id, inmate_number, count(*) FILTER (here) AS offense_rows,
       max(scheduled_cmp_dt) FILTER (serving) AS last_completion
FROM paired
GROUP BY request_id, inmate_number
HAVING offense_rows > 0 AND count(*) FILTER (chosen AND serving) > 0
   AND count(*) FILTER (NOT chosen AND (serving OR undecided)) = 0
