SELECT census_date, count(*) AS on_books, count(*) FILTER (census_date = first_day) AS admissions,
       count(*) FILTER (census_date = last_day AND NOT is_open) AS releases,
       count(*) FILTER (is_away) AS away, count(*) FILTER (NOT is_away) AS in_custody
FROM ${custody.booked_dates}
GROUP BY census_date
