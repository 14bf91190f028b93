-- The touches that earn credit.
WITH touches AS ${attribution.first_path_touches}
SELECT * FROM ${attribution.without_direct}
