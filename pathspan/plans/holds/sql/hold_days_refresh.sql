SELECT day_row.* FROM (
    SELECT day_row, unnest(range(open_gaps))
    FROM ${holds.judged_days}
    WHERE (billed OR bare_mention OR NOT mentions) AND (pending OR sentence OR presentence)
)
