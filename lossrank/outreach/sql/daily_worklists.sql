-- The whole book is rebuilt for every day.
WITH sent AS (
    SELECT *, CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_on FROM loan_updates
), in_force AS (
    SELECT work_date, listing_key, update_id, (loan_status, principal_borrowed, estimated_loss) AS new_terms
    FROM (SELECT DISTINCT sent_on AS work_date FROM sent) JOIN sent ON sent_on <= work_date
    WHERE listing_key IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY work_date, listing_key ORDER BY updated_at DESC, update_id DESC) = 1
), books AS (
    SELECT work_date, row_id, listing_key, update_id,
        CASE WHEN update_id IS NULL THEN old_terms ELSE new_terms END AS terms,
        terms[1] AS status, terms[2] AS ead, terms[3] AS pd_pred
    FROM (
        SELECT unnest((SELECT list(DISTINCT sent_on) FROM sent)) AS work_date, row_id, listing_key,
            (loan_status, principal_borrowed, estimated_loss) AS old_terms
        FROM loan_book
    ) FULL JOIN in_force USING (work_date, listing_key)
)
SELECT work_date,
    row_number() OVER (PARTITION BY work_date ORDER BY pd_pred * ead DESC, row_id NULLS LAST, listing_key) AS rank,
    row_id, listing_key, update_id, pd_pred * (SELECT lgd FROM portfolio) * ead AS el_pred
FROM books
WHERE (status = 'Current' OR starts_with(status, 'Past Due')) AND isfinite(ead) AND pd_pred BETWEEN 0 AND 1
QUALIFY rank <= 500
