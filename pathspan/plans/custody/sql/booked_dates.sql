-- Every date of every booking, and whether a gap covers it.
WITH dates AS (
    SELECT *, first_day + unnest(range(n_days))::INTEGER AS census_date FROM ${custody.bookings}
)
SELECT *, EXISTS (FROM ${holds.release_gaps} g
                  WHERE g.booking_number = d.booking_number AND census_date > credit_release_dt
                    AND coalesce(census_date < next_credit_arrived, true)) AS is_away
FROM dates d
