-- Moving the table to a clock leaves the same rows as a refresh at that clock.
SELECT * FROM ${holds.hold_days_refresh}
