-- The AUC in its rank-sum form, and average precision as the mean precision at the defaults.
SELECT (avg(mean_rank) FILTER (y_pd = 1) - (sum(y_pd) + 1) / 2) / nullif(count(*) - sum(y_pd), 0) AS auc,
    CASE WHEN min(y_pd) = 0 THEN avg(precision_here) FILTER (y_pd = 1) END AS ap,
    avg((pd_pred - y_pd) ** 2) AS brier,
    coalesce(sum(y_el) FILTER (rank <= 500), 0) AS loss_at_k,
    CASE WHEN sum(y_el) > 0 THEN loss_at_k / sum(y_el) END AS capture_at_k,
    CASE WHEN sum(y_el) > 0 THEN avg(y_el) FILTER (rank <= 500) / avg(y_el) END AS lift_at_k
FROM (
    SELECT *, (rank() OVER (ORDER BY pd_pred) + count(*) OVER (ORDER BY pd_pred)) / 2 AS mean_rank,
        avg(y_pd) OVER (ORDER BY pd_pred DESC) AS precision_here
    FROM held_out
)
