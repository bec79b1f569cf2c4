SELECT loan_status, count(*) AS n_rows, n_rows / (SELECT count(*) FROM loan_book) AS share,
    CASE WHEN loan_status = 'Completed' THEN 'good' WHEN loan_status IN ('Chargedoff', 'Defaulted') THEN 'bad'
        ELSE 'excluded' END AS outcome,
    outcome = 'excluded' AND lower(regexp_replace(coalesce(loan_status, ''), '[^A-Za-z]', '', 'g'))
        IN ('completed', 'chargedoff', 'defaulted') AS near_miss,
    row_number() OVER (ORDER BY n_rows DESC, loan_status NULLS FIRST) AS rank
FROM loan_book GROUP BY loan_status
