-- Every booked day, with its booking's gaps and the outcome of each rule.
WITH days AS (
    SELECT * REPLACE (
        offense_date::DATE AS offense_date, sentence_start_date::DATE AS sentence_start_date,
        sent_prj_cmp_dt::DATE AS sent_prj_cmp_dt, sentence_end_date::DATE AS sentence_end_date,
        billing_start_date::DATE AS billing_start_date, billing_end_date::DATE AS billing_end_date,
        regexp_replace(offense_notes, '[\r\n]', ' ', 'g') AS offense_notes)
    FROM ${holds.booking_days}
), gap_counts AS (
    SELECT booking_number, booking_day, count(*) AS gaps,
           count(*) FILTER (booking_day > credit_release_dt
                            AND coalesce(booking_day < next_credit_arrived, true)) AS covering
    FROM (SELECT DISTINCT booking_number, booking_day FROM days)
    JOIN ${holds.release_gaps} USING (booking_number)
    GROUP BY ALL
)
SELECT days AS day_row, inmate_number, booking_number, booking_day,
       coalesce(upper(rtrim(court_code, ' ')), '') AS court,
       upper(rtrim(disposition, ' ')) AS code,
       coalesce(gaps - covering, 1) AS open_gaps, coalesce(covering, 0) > 0 AS released,
       coalesce(regexp_matches(offense_notes, '(^|[^A-Za-z])[Pp]/?[Rr]([^A-Za-z]|$)'), false)
           AS mentions,
       coalesce(upper(offense_notes) IN ('PR', 'P/R'), false) AS bare_mention,
       coalesce(booking_day BETWEEN billing_start_date AND billing_end_date, false) AS billed,
       code = '' AND booking_day BETWEEN coalesce(offense_date, billing_start_date)
                                     AND billing_end_date AS pending,
       code = 'SEN' AND booking_day BETWEEN sentence_start_date
                                        AND coalesce(sent_prj_cmp_dt, billing_end_date) AS sentence,
       booking_day BETWEEN offense_date AND coalesce(date_of_dispo, sentence_start_date)
           AS presentence,
       code NOT IN ('', 'SEN') AND booking_day BETWEEN offense_date AND date_of_dispo AS disposed
FROM days LEFT JOIN gap_counts USING (booking_number, booking_day)
