SELECT file_id, coalesce(n_records, 0) AS n_rows, len(header) AS n_columns,
    coalesce(array_to_string([name FOR name IN header IF contains(lower(name), 'status')], ','), '') AS status_columns,
    CASE WHEN 'listing_creation_date' IN header THEN 1 - n_dated / n_records END AS unparsed_date_rate,
    earliest, latest, header[emptiest] AS emptiest_column, exposure_column, usable
FROM branch_headers
LEFT JOIN (
    SELECT file_id, count(*) AS n_records, count(parsed) AS n_dated, min(parsed) AS earliest, max(parsed) AS latest
    FROM branch_loans LEFT JOIN times ON written = listing_creation_date GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    SELECT file_id, position AS emptiest
    FROM (SELECT file_id, fields, generate_subscripts(header, 1) AS position FROM branch_loans)
    GROUP BY file_id, position
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(fields[position]), position) = 1
) USING (file_id)
