SELECT column_name, position, count(field) AS n_filled, count(number) AS n_numbers,
    CASE n_filled WHEN n_numbers THEN 'numeric'
        WHEN count(*) FILTER (lower(field) IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS kind,
    min(line_id) FILTER (field IS NOT NULL AND number IS NULL) AS first_non_number
FROM loan_columns LEFT JOIN (
    SELECT line_id, unnest(fields) AS field, unnest(numbers) AS number, generate_subscripts(fields, 1) AS position
    FROM export_records
) USING (position)
GROUP BY column_name, position
