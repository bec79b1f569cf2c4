SELECT column_name, fill_value, coalesce(max(modes.mode_count), 0) AS mode_count,
    count(*) FILTER (side = 'train' AND cell IS NULL) AS train_gaps,
    count(*) FILTER (side = 'test' AND cell IS NULL) AS test_gaps
FROM split_cells LEFT JOIN modes USING (column_name) WHERE role = 'categorical' GROUP BY column_name, fill_value
