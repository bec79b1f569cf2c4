SELECT column_name, count(*) - count(cell) AS n_null, count(cell) - count(parsed) AS n_invalid,
    1 - count(parsed) / count(*) AS unparsed_rate, min(parsed) AS earliest, max(parsed) AS latest
FROM loan_cells LEFT JOIN times ON written = cell
WHERE column_name IN ('listing_creation_date', 'closed_date', 'first_credit_date')
GROUP BY column_name
