SELECT CAST(least(floor(pd_pred * 10), 9) AS BIGINT) AS band, count(*) AS n_rows,
    count(*) FILTER (y_pd = 1) AS n_defaults, avg(pd_pred) AS mean_pd, n_defaults / n_rows AS default_rate,
    avg((pd_pred - y_pd) ** 2) AS brier, sum(el_pred) AS predicted_loss, sum(y_el) AS realized_loss
FROM held_out GROUP BY band
