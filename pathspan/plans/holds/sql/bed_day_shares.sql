WITH portions AS (
    SELECT *, date_trunc('month', booking_day)::DATE AS month_start,
           count(*) OVER (PARTITION BY inmate_number, booking_day) AS courts
    FROM (SELECT DISTINCT court, inmate_number, booking_day FROM ${holds.strict_court_days})
), months AS (
    SELECT month_start, count(DISTINCT (inmate_number, booking_day)) AS bed_days
    FROM portions GROUP BY month_start
)
SELECT court, month_start, count(*) AS held_days, count(*) FILTER (courts = 1) AS sole_days,
       sum(1 / courts) AS charged_days, sum(1 / courts) / min(bed_days) AS month_share
FROM portions JOIN months USING (month_start)
GROUP BY ALL
