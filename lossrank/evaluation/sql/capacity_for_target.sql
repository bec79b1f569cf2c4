SELECT target_percent, min(rank) AS k, arg_min(loss_so_far, rank) AS loss_at_k, min(rank) / n AS account_share
FROM (SELECT CAST(unnest([25, 50, 80, 90]) AS BIGINT) AS target_percent, * FROM held_out_totals)
LEFT JOIN (SELECT rank, sum(y_el) OVER (ORDER BY rank) AS loss_so_far FROM held_out)
    ON loss_so_far * 100 >= positive_loss * target_percent
GROUP BY target_percent, n
