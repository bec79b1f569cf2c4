SELECT borrower_region, row_number() OVER (PARTITION BY borrower_region ORDER BY book_rank) AS rank, row_id,
    listing_key, el_pred, sum(el_pred) OVER (PARTITION BY borrower_region) AS region_el
FROM open_book QUALIFY rank <= 200
