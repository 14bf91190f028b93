SELECT DISTINCT inmate_number, last_nm, first_nm, mid_nm, booking_number,
       in_date::DATE + n::INTEGER AS booking_day, out_date, offense_number, offense_date,
       court_code, court_name, disposition, date_of_dispo, offense_notes, sentence_start_date,
       sent_prj_cmp_dt, sentence_end_date, billing_start_date, billing_end_date
FROM (
    SELECT *, unnest(range(least(10000, out_date::DATE - in_date::DATE + 1))) AS n
    FROM (SELECT * REPLACE (
              coalesce(out_date, TIMESTAMP '2025-03-01 12:00:00') AS out_date,
              coalesce(billing_end_date, TIMESTAMP '2025-03-01 12:00:00') AS billing_end_date)
          FROM stays WHERE in_date IS NOT NULL)
)
