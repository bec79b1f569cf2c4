SELECT stage, count(row_id) AS n_rows, count(*) FILTER (loan_status = 'Completed') AS n_completed,
    count(*) FILTER (loan_status = 'Chargedoff') AS n_chargedoff,
    count(*) FILTER (loan_status = 'Defaulted') AS n_defaulted
FROM (SELECT unnest(['raw', 'resolved', 'with_exposure', 'dated', 'train', 'test']) AS stage)
LEFT JOIN (
    SELECT 'raw' AS stage, row_id, loan_status FROM loans
    UNION ALL SELECT 'resolved', row_id, loan_status FROM loans WHERE is_resolved
    UNION ALL SELECT 'with_exposure', row_id, loan_status FROM cohort
    UNION ALL SELECT 'dated', row_id, loan_status FROM dated
    UNION ALL SELECT side, row_id, loan_status FROM split
) USING (stage)
GROUP BY stage
