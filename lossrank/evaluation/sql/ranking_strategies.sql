-- A random order gives every account the mean loss in expectation.
WITH ranked AS (
    SELECT 'expected_loss' AS strategy, rank, y_el FROM held_out
    UNION ALL SELECT 'probability', row_number() OVER (ORDER BY pd_pred DESC, row_id), y_el FROM held_out
    UNION ALL SELECT 'exposure', row_number() OVER (ORDER BY ead DESC, row_id), y_el FROM held_out
    UNION ALL SELECT 'hindsight', row_number() OVER (ORDER BY y_el DESC, row_id), y_el FROM held_out
    UNION ALL SELECT 'random', rank, avg(y_el) OVER () FROM held_out
), cases AS (
    SELECT unnest(['expected_loss', 'probability', 'exposure', 'hindsight', 'random']) AS strategy, capacity
    FROM (SELECT CAST(unnest([200, 500, 1000]) AS BIGINT) AS capacity)
)
SELECT cases.strategy, capacity, count(rank) AS k, coalesce(sum(y_el), 0) AS loss_at_k,
    sum(y_el) / (SELECT positive_loss FROM held_out_totals) AS capture_at_k,
    avg(y_el) / (SELECT positive_loss / n FROM held_out_totals) AS lift_at_k
FROM cases LEFT JOIN ranked ON ranked.strategy = cases.strategy AND rank <= capacity
GROUP BY cases.strategy, capacity
