SELECT row_number() OVER (ORDER BY line_id) AS record_no, line_id, fields[1] AS listing_key, parsed AS listed_at,
    fields[7] AS loan_status, numbers[9] AS principal_borrowed
FROM export_records LEFT JOIN times ON written = fields[6]
QUALIFY record_no <= 5000
