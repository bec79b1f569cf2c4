SELECT year(listed_at) AS listing_year, count(*) AS n_resolved, count(*) - count(ead) AS n_dropped,
    count(*) FILTER (ead IS NULL AND isfinite(loan_original_amount)) AS n_with_amount,
    count(*) FILTER (ead IS NULL AND y_pd = 1) AS dropped_defaults,
    coalesce(sum(loss) FILTER (ead IS NULL AND y_pd = 1), 0) AS dropped_loss
FROM loans WHERE is_resolved GROUP BY listing_year
