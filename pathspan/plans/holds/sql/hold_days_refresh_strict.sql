SELECT day_row.*
FROM ${holds.judged_days}
WHERE NOT released AND (billed OR NOT mentions)
  AND (pending OR sentence OR (presentence AND code = 'SEN') OR disposed)
