SELECT row_id, listing_key, loan_status, pd_pred, (SELECT lgd FROM portfolio) AS lgd_pred, ead,
    pd_pred * (SELECT lgd FROM portfolio) * ead AS el_pred
FROM loans
