SELECT capacity, count(rank) AS k, coalesce(sum(el_pred), 0) AS expected_at_k, coalesce(sum(y_el), 0) AS loss_at_k,
    sum(y_el) / (SELECT positive_loss FROM held_out_totals) AS capture_at_k,
    avg(y_el) / (SELECT positive_loss / n FROM held_out_totals) AS lift_at_k
FROM (SELECT CAST(unnest([200, 500, 1000]) AS BIGINT) AS capacity) LEFT JOIN held_out ON rank <= capacity
GROUP BY capacity
