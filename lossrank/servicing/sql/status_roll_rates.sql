SELECT loans.loan_status AS from_status,
    CASE WHEN update_id IS NULL THEN loans.loan_status ELSE latest_updates.loan_status END AS to_status,
    count(*) AS n_accounts, coalesce(sum(ead), 0) AS total_ead,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS roll_rate
FROM loans LEFT JOIN latest_updates USING (listing_key) WHERE is_open GROUP BY from_status, to_status
