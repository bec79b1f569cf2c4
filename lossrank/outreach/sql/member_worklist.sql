SELECT row_id, member_key, dense_rank() OVER (ORDER BY round(member_el, 2) DESC, member_key) AS member_rank, member_el,
    count(*) OVER (PARTITION BY member_key) AS n_accounts,
    row_number() OVER (PARTITION BY member_key ORDER BY book_rank) AS account_rank, el_pred
FROM open_book JOIN (SELECT member_key, sum(el_pred) AS member_el FROM open_book GROUP BY member_key) USING (member_key)
QUALIFY member_rank <= 500
