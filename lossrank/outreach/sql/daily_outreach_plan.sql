SELECT row_id, listing_key, book_rank AS rank, CAST(ceil(book_rank / 500) AS BIGINT) AS day_no, el_pred,
    sum(el_pred) OVER (ORDER BY book_rank) AS cumulative_el
FROM open_book
