WITH entries AS (
    SELECT row_id, side, 0 AS block, position, '' AS category, coalesce(number, fill_value) AS value
    FROM split_cells JOIN medians USING (column_name)
    UNION ALL
    SELECT row_id, side, 1, position, coalesce(cell, fill_value), 1 FROM split_cells JOIN modes USING (column_name)
), layout AS (
    SELECT position, category, CAST(row_number() OVER (ORDER BY block, position, category) - 1 AS INTEGER) AS slot
    FROM entries WHERE side = 'train' GROUP BY block, position, category
)
SELECT row_id, side, (SELECT count(*) FROM layout) AS n_slots,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL AND value <> 0), []) AS slots,
    coalesce(list(value ORDER BY slot) FILTER (slot IS NOT NULL AND value <> 0), []) AS slot_values
FROM entries LEFT JOIN layout USING (position, category) GROUP BY row_id, side
