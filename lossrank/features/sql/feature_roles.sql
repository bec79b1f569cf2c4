SELECT column_name, role,
    count(*) FILTER (side = 'train' AND (number IS NOT NULL OR kind = 'text' AND cell IS NOT NULL)) AS n_train_values,
    n_train_values > 0 AND role IN ('numeric', 'categorical') AS is_feature,
    n_train_values > 0 AND role IN ('numeric', 'categorical', 'snapshot') AS in_snapshot_model
FROM split_cells GROUP BY column_name, role
