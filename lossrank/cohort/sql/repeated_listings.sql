SELECT sides, count(*) AS n_listings, CAST(sum(n - 1) AS BIGINT) AS n_extra_rows, max(n) AS most_rows,
    sum(recounted) AS recounted_loss
FROM (
    SELECT CASE count(DISTINCT side) WHEN 2 THEN 'both' ELSE min(side) END AS sides, count(*) AS n,
        sum(y_el) - max(y_el) AS recounted
    FROM split WHERE listing_key IS NOT NULL GROUP BY listing_key HAVING n > 1
)
GROUP BY sides
