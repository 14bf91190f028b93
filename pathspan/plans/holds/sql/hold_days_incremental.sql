-- Updating the corrected bookings leaves the same rows as a refresh of the corrected stays.
WITH corrected AS ${custody.stay_changes_merge}
SELECT * FROM (WITH stays AS (FROM corrected) SELECT * FROM ${holds.hold_days_refresh})
