-- Steps over the loan book and the feed that the definitions share.
loan_cells AS (
    SELECT * FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id)) AS VARCHAR) FROM loan_book)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
loan_columns AS (
    SELECT column_name, row_number() OVER () AS position,
        CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'numeric' END AS kind,
        CASE
            WHEN column_name IN ('listing_key', 'listing_number', 'loan_key', 'loan_number', 'member_key') THEN 'id'
            WHEN column_name = 'loan_status' THEN 'status'
            WHEN column_name = 'listing_creation_date' THEN 'time'
            WHEN column_name IN ('closed_date', 'estimated_loss', 'principal_outstanding')
                OR starts_with(column_name, 'lp_') THEN 'leakage'
            WHEN column_name IN ('loan_current_days_delinquent', 'amount_delinquent', 'current_delinquencies')
                THEN 'snapshot'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            ELSE 'numeric'
        END AS role
    FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM loan_book)
),
fill_rates AS (
    SELECT column_name, kind, count(cell) FILTER (kind <> 'numeric' OR cell NOT LIKE '%nan') AS n_populated,
        n_populated / count(*) AS fill_rate
    FROM loan_cells JOIN loan_columns USING (column_name) GROUP BY column_name, kind
),
loans AS (
    SELECT loan_book.*, times.parsed AS listed_at,
        loan_status IN ('Completed', 'Chargedoff', 'Defaulted') AS is_resolved,
        loan_status = 'Current' OR starts_with(loan_status, 'Past Due') AS is_open,
        CAST(loan_status IN ('Chargedoff', 'Defaulted') AS BIGINT) AS y_pd,
        CASE WHEN isfinite(principal_borrowed) THEN principal_borrowed END AS ead,
        CASE WHEN isfinite(lp_net_principal_loss) THEN lp_net_principal_loss END AS loss,
        CASE WHEN estimated_loss BETWEEN 0 AND 1 THEN estimated_loss END AS pd_pred
    FROM loan_book LEFT JOIN times ON times.written = listing_creation_date
),
cohort AS (
    SELECT *,
        CASE WHEN y_pd = 1 AND ead <> 0 AND loss IS NOT NULL THEN greatest(least(loss / ead, 1), 0) ELSE 0 END AS y_lgd,
        y_lgd * ead AS y_el
    FROM loans WHERE is_resolved AND ead IS NOT NULL
),
dated AS (
    SELECT *, row_number() OVER (ORDER BY listed_at) - 1 AS time_position, count(*) OVER () AS n_dated
    FROM cohort WHERE listed_at IS NOT NULL
),
split AS (
    SELECT *, CASE WHEN listed_at < (
        SELECT listed_at FROM dated WHERE time_position = least(greatest(n_dated * 4 // 5, 1), n_dated - 1)
    ) THEN 'train' ELSE 'test' END AS side
    FROM dated WHERE n_dated > 1
),
split_cells AS (
    SELECT row_id, side, y_pd, loan_columns.*, cell,
        CASE WHEN kind = 'boolean' THEN CAST(cell = 'true' AS DOUBLE)
            WHEN kind = 'numeric' AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM split JOIN loan_cells USING (row_id) JOIN loan_columns USING (column_name)
),
medians AS (
    SELECT column_name, median(number) AS fill_value
    FROM split_cells WHERE side = 'train' AND role = 'numeric' AND number IS NOT NULL GROUP BY ALL
),
modes AS (
    SELECT column_name, cell AS fill_value, count(*) AS mode_count
    FROM split_cells WHERE side = 'train' AND role = 'categorical' AND cell IS NOT NULL GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
),
portfolio AS (
    SELECT count(*) AS n_defaults, coalesce(avg(y_lgd), 0.45) AS lgd FROM split WHERE side = 'train' AND y_pd = 1
),
held_out AS (
    SELECT *, pd_pred * (SELECT lgd FROM portfolio) * ead AS el_pred,
        row_number() OVER (ORDER BY pd_pred * ead DESC, row_id) AS rank
    FROM split WHERE side = 'test' AND pd_pred IS NOT NULL
),
held_out_totals AS (
    SELECT count(*) AS n, CASE WHEN sum(y_el) > 0 THEN sum(y_el) END AS positive_loss FROM held_out
),
open_book AS (
    SELECT *, pd_pred * (SELECT lgd FROM portfolio) * ead AS el_pred,
        row_number() OVER (ORDER BY pd_pred * ead DESC, row_id) AS book_rank
    FROM loans WHERE is_open AND ead IS NOT NULL AND pd_pred IS NOT NULL
),
latest_updates AS (
    SELECT * FROM loan_updates WHERE listing_key IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY updated_at DESC, update_id DESC) = 1
)
