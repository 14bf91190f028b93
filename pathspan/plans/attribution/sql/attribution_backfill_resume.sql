-- Stopping and resuming leaves the same rows as one load.
SELECT * FROM ${attribution.attribution_load}
