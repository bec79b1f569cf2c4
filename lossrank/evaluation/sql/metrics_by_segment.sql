SELECT dimension, segment, count(*) AS n_rows, count(*) FILTER (y_pd = 1) AS n_defaults,
    (avg(mean_rank) FILTER (y_pd = 1) - (n_defaults + 1) / 2) / nullif(n_rows - n_defaults, 0) AS auc,
    CASE WHEN n_defaults < n_rows THEN avg(precision_here) FILTER (y_pd = 1) END AS ap,
    avg((pd_pred - y_pd) ** 2) AS brier, sum(y_el) AS total_loss, count(*) FILTER (rank <= 500) AS n_selected,
    coalesce(sum(y_el) FILTER (rank <= 500), 0) AS selected_loss
FROM (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank, avg(y_pd) OVER downward AS precision_here
    FROM (
        SELECT unnest(['risk_grade', 'borrower_region']) AS dimension, unnest([risk_grade, borrower_region]) AS segment,
            pd_pred, y_pd, y_el, rank
        FROM held_out
    )
    WINDOW upward AS (PARTITION BY dimension, segment ORDER BY pd_pred),
        downward AS (PARTITION BY dimension, segment ORDER BY pd_pred DESC)
)
GROUP BY dimension, segment
