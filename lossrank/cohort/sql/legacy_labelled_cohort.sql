SELECT file_id, record_no, exposure_column AS ead_source, ead, CAST(status <> 'Completed' AS BIGINT) AS y_pd,
    CASE WHEN y_pd = 1 AND ead <> 0 AND isfinite(loss) THEN greatest(least(loss / ead, 1), 0) ELSE 0 END AS y_lgd,
    y_lgd * ead AS y_el
FROM (
    SELECT *, fields[list_position(header, 'loan_status')] AS status,
        numbers[list_position(header, exposure_column)] AS ead,
        numbers[list_position(header, 'lp_net_principal_loss')] AS loss
    FROM branch_loans WHERE usable
)
WHERE status IN ('Completed', 'Chargedoff', 'Defaulted') AND isfinite(ead)
