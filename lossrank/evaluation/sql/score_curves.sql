SELECT DISTINCT pd_pred AS threshold, count(*) OVER (PARTITION BY pd_pred) AS n_rows,
    count(*) FILTER (y_pd = 1) OVER (ORDER BY pd_pred DESC) AS tp,
    count(*) FILTER (y_pd = 0) OVER (ORDER BY pd_pred DESC) AS fp,
    tp / nullif(sum(y_pd) OVER (), 0) AS recall, fp / nullif(sum(1 - y_pd) OVER (), 0) AS fp_rate,
    tp / (tp + fp) AS "precision"
FROM held_out
