SELECT file_id, record_no,
    fields[list_position(header, 'listing_key')] AS listing_key,
    parsed AS listed_at,
    fields[list_position(header, 'loan_status')] AS loan_status,
    numbers[list_position(header, 'loan_original_amount')] AS loan_original_amount,
    fields[list_position(header, 'borrower_region')] AS borrower_region,
    fields[list_position(header, 'occupation')] AS occupation,
    fields[list_position(header, 'lp_notes')] AS lp_notes
FROM branch_loans LEFT JOIN times ON written = listing_creation_date
