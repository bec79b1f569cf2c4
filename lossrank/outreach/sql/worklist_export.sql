SELECT rank, listing_key, loan_status, pd_pred, (SELECT lgd FROM portfolio) AS lgd_pred, ead, el_pred, y_pd, y_lgd, y_el
FROM held_out WHERE rank <= 500
