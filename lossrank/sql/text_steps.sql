-- Steps that read CSV text and dates, which the definitions share.
branch_records AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (
        SELECT file_id, list_filter(
            regexp_extract_all(
                array_to_string(
                    [chr(CAST('0x' || pair AS INTEGER)) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], ''),
                '((?:"[^"]*(?:"|\z))*[^,\n]*?(?:,(?:"[^"]*(?:"|\z))*[^,\n]*?)*)(?:\r?\n|\z)', 1),
            lambda record: record <> '') AS records
        FROM legacy_files
    )
),
csv_records AS (
    SELECT *,
        regexp_full_match(',' || record, '(,("[^"]*")*([^",][^,]*)?)*') AS is_closed,
        [
            CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(field, '^"(?:[^"]|"")*"', '')
                ELSE field END
            FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*")*[^,]*)', 1)
        ] AS texts,
        [
            CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN field END
            FOR field IN texts
        ] AS fields,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(field) AS DOUBLE) END
            FOR field IN texts
        ] AS numbers
    FROM (
        SELECT line_id, file_name, line_text AS record FROM export_lines WHERE line_no <> 1 AND line_text <> ''
        UNION ALL BY NAME SELECT * FROM branch_records
    )
),
export_records AS (
    SELECT * FROM csv_records WHERE line_id IS NOT NULL AND is_closed AND len(fields) <= 40
),
branch_headers AS (
    SELECT file_id, coalesce(texts, []) AS header,
        CASE WHEN 'principal_borrowed' IN header THEN 'principal_borrowed'
            WHEN 'loan_original_amount' IN header THEN 'loan_original_amount' END AS exposure_column,
        exposure_column IS NOT NULL AND 'loan_status' IN header AND 'lp_net_principal_loss' IN header AS usable
    FROM legacy_files LEFT JOIN (SELECT file_id, texts FROM csv_records WHERE place = 1) USING (file_id)
),
branch_loans AS (
    SELECT branch_headers.*, fields, numbers, row_number() OVER (PARTITION BY file_id ORDER BY place) AS record_no,
        fields[list_position(header, 'listing_creation_date')] AS listing_creation_date
    FROM branch_headers JOIN csv_records USING (file_id) WHERE place > 1 AND is_closed AND len(fields) <= len(header)
),
times AS (
    SELECT written, CASE
        WHEN regexp_full_match(value, '0000-.*|.*/0000') THEN NULL
        WHEN regexp_full_match(value, '\d\d/\d\d/\d{4}') THEN try_strptime(value, '%m/%d/%Y')
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?')
            THEN TRY_CAST(left(regexp_replace(value, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) - to_minutes(coalesce(
                TRY_CAST(zone[1:3] AS INTEGER) * 60 + TRY_CAST(zone[1] || zone[5:6] AS INTEGER), 0))
        END AS parsed
    FROM (
        SELECT written, trim(written, ' ') AS value, regexp_extract(value, '[+-]\d\d:\d\d$') AS zone
        FROM (
            SELECT unnest([listing_creation_date, closed_date, first_credit_date]) AS written FROM loan_book
            UNION SELECT listing_creation_date FROM loan_updates
            UNION SELECT fields[6] FROM export_records
            UNION SELECT listing_creation_date FROM branch_loans
        )
    )
)
