WITH beds AS (
    SELECT *, count(*) OVER (PARTITION BY court) AS total
    FROM (SELECT DISTINCT court, inmate_number, booking_day FROM ${holds.strict_court_days})
    WHERE court <> ''
)
SELECT a.court AS court_a, b.court AS court_b, count(*) AS shared_days,
       count(DISTINCT inmate_number) AS shared_inmates, a.total AS days_a, b.total AS days_b,
       count(*) / (a.total + b.total - count(*)) AS overlap
FROM beds a JOIN beds b USING (inmate_number, booking_day)
WHERE a.court < b.court
GROUP BY a.court, b.court, a.total, b.total
