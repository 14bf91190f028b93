WITH dated AS (
    SELECT *, DATE '2025-03-01' + unnest(range(90))::INTEGER AS as_of_date
    FROM ${roster.judged_rows} WHERE inmate_number IS NOT NULL
), inmates AS (
    SELECT as_of_date, list(DISTINCT coalesce(facility, '')) AS facilities,
           count(*) FILTER (NOT listed AND (serving OR undecided)) > 0 AS is_blocked
    FROM (SELECT *, sentenced AND scheduled_cmp_dt >= as_of_date + INTERVAL 12 HOURS AS serving
          FROM dated)
    GROUP BY as_of_date, inmate_number
    HAVING bool_or(listed AND serving)
)
SELECT as_of_date, facility, count(*) FILTER (NOT is_blocked) AS movable,
       count(*) FILTER (is_blocked) AS blocked
FROM (SELECT *, unnest(facilities) AS facility FROM inmates)
GROUP BY ALL
