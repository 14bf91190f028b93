WITH segments AS (
    SELECT booking_number, credit_arrive_dt AS arrived, count(*) AS copies,
           coalesce(credit_release_dt, TIMESTAMP '2025-03-01 12:00:00') AS released
    FROM custody_segments WHERE booking_number IS NOT NULL
    GROUP BY booking_number, credit_arrive_dt, credit_release_dt, release_type
), judged AS (
    SELECT *,
           (SELECT count(*) FROM segments o
            WHERE o.booking_number = s.booking_number AND o.arrived = s.arrived) > 1 AS is_tied,
           EXISTS (FROM segments o WHERE o.booking_number = s.booking_number
                   AND o.arrived < s.arrived AND s.arrived < o.released) AS is_overlapping
    FROM segments s
), counted AS (
    SELECT booking_number, coalesce(bool_or(known), false) AS in_stays,
           coalesce(sum(copies), 0)::BIGINT AS n_segments,
           coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
           count(copies) FILTER (arrived IS NULL) AS no_arrival,
           count(*) FILTER (released < arrived) AS reversed, count(*) FILTER (is_tied) AS tied,
           count(*) FILTER (is_overlapping) AS overlapping
    FROM (SELECT DISTINCT booking_number, true AS known FROM stays WHERE booking_number IS NOT NULL)
    FULL JOIN judged USING (booking_number)
    GROUP BY booking_number
)
SELECT * FROM counted
WHERE NOT in_stays OR n_segments = 0 OR repeats + no_arrival + reversed + tied + overlapping > 0
