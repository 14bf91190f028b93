"""Jobs and reports for hold days, the days on which a court holds an inmate."""
