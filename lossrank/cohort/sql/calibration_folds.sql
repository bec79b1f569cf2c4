SELECT row_id, y_pd, row_number() OVER (PARTITION BY y_pd ORDER BY listed_at, row_id) - 1 AS class_position,
    3 * class_position // count(*) OVER (PARTITION BY y_pd) AS fold
FROM split WHERE side = 'train'
