SELECT court,
       CASE WHEN released THEN 'temporary_release' WHEN mentions AND NOT billed THEN 'recognizance'
            WHEN pending THEN 'pending' WHEN sentence THEN 'sentence'
            WHEN presentence AND code = 'SEN' THEN 'presentence' WHEN disposed THEN 'disposed'
            ELSE 'outside' END AS reason,
       count(*) AS day_rows, count(DISTINCT booking_number) AS bookings
FROM ${holds.judged_days}
GROUP BY ALL
