SELECT column_name, fill_value, fill_value IS NULL AS dropped,
    count(*) FILTER (side = 'train' AND number IS NULL) AS train_gaps,
    count(*) FILTER (side = 'test' AND number IS NULL) AS test_gaps,
    avg(coalesce(number, fill_value)) FILTER (side = 'test' AND fill_value IS NOT NULL) AS test_mean
FROM split_cells LEFT JOIN medians USING (column_name) WHERE role = 'numeric' GROUP BY column_name, fill_value
