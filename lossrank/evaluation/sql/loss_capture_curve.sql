SELECT step AS "percent", count(rank) AS k, count(*) FILTER (y_pd = 1) AS defaults_at_k,
    coalesce(sum(y_el), 0) AS loss_at_k,
    sum(y_el) / (SELECT positive_loss FROM held_out_totals) AS capture_at_k,
    avg(y_el) / (SELECT positive_loss / n FROM held_out_totals) AS lift_at_k
FROM (SELECT unnest(range(1, 101)) AS step, n FROM held_out_totals) LEFT JOIN held_out ON (rank - 1) * 100 < n * step
GROUP BY step
