SELECT row_id, listed_at, y_pd, side FROM split
