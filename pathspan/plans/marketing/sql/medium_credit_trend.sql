WITH daily AS (
    SELECT medium, ga_date AS credited_on, sum(numerator / denominator) AS earned
    FROM ${attribution.kept_touches} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(credited_on), max(credited_on), INTERVAL 1 DAY))::DATE
        AS ga_date
    FROM daily
)
SELECT medium, ga_date, sum(if(ga_date = credited_on, earned, 0)) AS credit,
       sum(if(ga_date - credited_on BETWEEN 0 AND 6, earned, 0)) AS last_7_days,
       sum(if(ga_date - credited_on BETWEEN 7 AND 13, earned, 0)) AS previous_7_days,
       sum(if(credited_on <= ga_date, earned, 0)) AS running_credit
FROM daily, calendar
GROUP BY ALL
