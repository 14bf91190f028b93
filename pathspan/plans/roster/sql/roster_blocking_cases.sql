WITH judged AS ${roster.judged_rows}
SELECT inmate_number, code AS blocking_court, count(*) FILTER (active) AS active_rows,
       count(*) FILTER (undecided) AS undecided_rows,
       max(scheduled_cmp_dt) FILTER (active) AS last_completion
FROM judged
WHERE NOT listed AND (active OR undecided)
  AND inmate_number IN (SELECT inmate_number FROM judged WHERE listed AND active)
GROUP BY ALL
