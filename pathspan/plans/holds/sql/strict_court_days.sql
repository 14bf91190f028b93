-- The strict hold days of identified inmates, with their court's label.
SELECT *, coalesce(upper(rtrim(court_code, ' ')), '') AS court
FROM ${holds.hold_days_refresh_strict}
WHERE inmate_number IS NOT NULL
