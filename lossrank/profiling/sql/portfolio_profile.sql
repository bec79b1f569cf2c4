SELECT 'shape' AS section, 'rows' AS item, CAST(count(*) AS DOUBLE) AS value FROM loan_book
UNION ALL SELECT 'shape', 'columns', count(*) FROM loan_columns
UNION ALL SELECT 'column', column_name, position FROM loan_columns
UNION ALL SELECT 'keyword', word || ':' || column_name, 1
    FROM (
        SELECT column_name, unnest(['status', 'loss', 'principal', 'outstanding', 'balance', 'delinq', 'charge',
            'recovery', 'closed', 'date']) AS word
        FROM loan_columns
    ) WHERE contains(lower(column_name), word)
UNION ALL (SELECT 'status', loan_status, count(*) FROM loan_book GROUP BY 2 ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 30)
UNION ALL SELECT 'date', 'unparsed_rate', 1 - count(listed_at) / count(*) FROM loans
UNION ALL SELECT 'date', 'earliest', floor(epoch(min(listed_at))) FROM loans
UNION ALL SELECT 'date', 'latest', floor(epoch(max(listed_at))) FROM loans
UNION ALL (SELECT 'missing', column_name, 1 - fill_rate FROM fill_rates ORDER BY n_populated, column_name LIMIT 10)
UNION ALL SELECT 'types', CASE kind WHEN 'numeric' THEN kind ELSE 'other' END, count(*) FROM loan_columns GROUP BY 2
UNION ALL SELECT 'label_field', name, CAST(name IN (SELECT column_name FROM loan_columns) AS INTEGER)
    FROM (SELECT unnest(['principal_borrowed', 'loan_original_amount', 'lp_net_principal_loss']) AS name)
