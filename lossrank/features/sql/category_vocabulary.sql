SELECT column_name, category,
    CASE WHEN n_train > 0 THEN row_number() OVER (PARTITION BY column_name, n_train > 0 ORDER BY category) - 1 END
        AS position,
    n_train, n_test
FROM (
    SELECT column_name, coalesce(cell, fill_value) AS category, count(*) FILTER (side = 'train') AS n_train,
        count(*) FILTER (side = 'test') AS n_test
    FROM split_cells JOIN modes USING (column_name) GROUP BY ALL
)
