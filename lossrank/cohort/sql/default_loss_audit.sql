SELECT
    CASE WHEN loss IS NULL THEN 'missing_loss' WHEN ead = 0 THEN 'zero_exposure' WHEN loss / ead < 0 THEN 'below_zero'
        WHEN loss / ead > 1 THEN 'above_one' ELSE 'in_range' END AS reason,
    count(*) AS n_defaults, sum(ead) AS total_ead, coalesce(sum(loss), 0) AS booked_loss, sum(y_el) AS realized_loss,
    avg(y_lgd) AS mean_lgd
FROM cohort WHERE y_pd = 1 GROUP BY reason
