SELECT CAST(date_trunc('quarter', listed_at) AS DATE) AS vintage, count(*) AS n_loans, sum(ead) AS total_ead,
    avg(pd_pred) AS mean_pd, avg(y_pd) AS default_rate, avg(y_lgd) FILTER (y_pd = 1) AS mean_lgd,
    sum(pd_pred * ead) * (SELECT lgd FROM portfolio) AS predicted_loss, sum(y_el) AS realized_loss
FROM cohort WHERE pd_pred IS NOT NULL GROUP BY vintage
