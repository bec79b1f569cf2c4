-- The AUC in its rank-sum form, with tied values sharing their mean rank.
SELECT column_name, role IN ('leakage', 'snapshot') AS excluded, count(number) AS n_values,
    count(number) FILTER (y_pd = 1) AS n_defaults,
    (sum(mean_rank) FILTER (y_pd = 1 AND number IS NOT NULL) - n_defaults * (n_defaults + 1) / 2)
        / nullif(n_defaults * (n_values - n_defaults), 0) AS auc
FROM (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM split_cells WHERE side = 'train' AND kind <> 'text' AND role <> 'id'
    WINDOW by_value AS (PARTITION BY column_name ORDER BY number NULLS LAST)
)
GROUP BY column_name, role
