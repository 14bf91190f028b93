SELECT booking_number, first_day, last_day, count(*) AS booked_days,
       count(*) FILTER (is_away) AS released_days, count(*) FILTER (NOT is_away) AS served_days
FROM ${custody.booked_dates}
GROUP BY ALL
