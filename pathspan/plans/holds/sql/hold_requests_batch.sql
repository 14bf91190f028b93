WITH asked AS (
    SELECT * FROM report_requests WHERE report_kind = 'holds'
), matched AS (
    SELECT DISTINCT request_id, inmate_number, booking_day
    FROM (SELECT *, unnest(string_split(courts, ',')) AS token FROM asked)
    JOIN ${holds.hold_days_refresh} ON lower(rtrim(token, ' ')) = lower(rtrim(court_code, ' '))
    WHERE inmate_number IS NOT NULL AND booking_day BETWEEN start_date AND end_date
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY request_id, booking_day) AS that_day FROM matched
)
SELECT request_id, count(DISTINCT inmate_number) AS inmates, count(booking_day) AS inmate_days,
       coalesce(max(that_day), 0) AS peak_inmates
FROM asked LEFT JOIN sized USING (request_id)
GROUP BY request_id
