WITH judged AS (
    SELECT *, coalesce(out_date::DATE, DATE '2025-03-01') AS last_day, concat_ws(',',
        if(inmate_number IS NULL OR booking_number IS NULL OR offense_number IS NULL,
           'missing_id', NULL),
        if(coalesce(trim(court_code, ' '), '') = '', 'missing_court', NULL),
        if(in_date IS NULL, 'missing_in_date', NULL),
        if(last_day < in_date::DATE, 'reversed_stay', NULL),
        if(last_day - in_date::DATE >= 10000, 'over_day_limit', NULL),
        if(billing_start_date IS NULL, 'missing_billing_start', NULL),
        if(coalesce(billing_end_date::DATE, DATE '2025-03-01') < billing_start_date::DATE,
           'reversed_billing', NULL),
        if(lower(rtrim(disposition, ' ')) = 'sen' AND sentence_start_date IS NULL,
           'sentence_without_start', NULL)) AS faults
    FROM stays
)
SELECT inmate_number, booking_number, offense_number, in_date, out_date, faults
FROM judged
WHERE faults <> ''
