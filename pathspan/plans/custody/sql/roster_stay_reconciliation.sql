WITH listed AS (
    SELECT inmate_number, count(*) AS n,
           string_agg(DISTINCT code, ',' ORDER BY code) FILTER (code <> '') AS courts
    FROM (SELECT *, upper(rtrim(court, ' ')) AS code FROM roster)
    WHERE inmate_number IS NOT NULL GROUP BY inmate_number
), staying AS (
    SELECT inmate_number, count(*) AS n,
           string_agg(DISTINCT code, ',' ORDER BY code) FILTER (code <> '') AS courts
    FROM (SELECT *, upper(rtrim(court_code, ' ')) AS code FROM stays)
    WHERE inmate_number IS NOT NULL AND out_date IS NULL GROUP BY inmate_number
)
SELECT inmate_number, coalesce(r.n, 0) AS roster_rows, coalesce(s.n, 0) AS open_stay_rows,
       coalesce(r.courts, '') AS roster_courts, coalesce(s.courts, '') AS stay_courts,
       CASE WHEN s.n IS NULL THEN 'roster_only' WHEN r.n IS NULL THEN 'stays_only'
            WHEN roster_courts = stay_courts THEN 'agree' ELSE 'courts_differ' END AS status
FROM listed r FULL JOIN staying s USING (inmate_number)
