SELECT line_id, fields[1] AS listing_key, parsed AS listed_at, fields[7] AS loan_status,
    numbers[9] AS principal_borrowed, fields[17] AS occupation, fields[18] AS employment_status,
    CASE lower(fields[20]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_homeowner,
    numbers[39] AS lp_net_principal_loss, fields[40] AS lp_notes, 40 - list_count(fields) AS n_missing
FROM export_records LEFT JOIN times ON written = fields[6]
