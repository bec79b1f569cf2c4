SELECT row_id, listing_key, loan_status, y_pd, ead, loss, y_lgd, y_el FROM cohort
