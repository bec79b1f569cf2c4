SELECT column_name, true AS present, count(*) FILTER (isfinite(amount)) AS n_usable,
    count(*) FILTER (amount = 0) AS n_zero, count(*) FILTER (isfinite(amount) AND amount < 0) AS n_negative
FROM (SELECT column_name, TRY_CAST(cell AS DOUBLE) AS amount FROM loan_cells)
WHERE column_name IN ('principal_borrowed', 'loan_original_amount', 'lp_net_principal_loss')
GROUP BY column_name
