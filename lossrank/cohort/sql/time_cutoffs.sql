SELECT test_percent, n_dated, position, cutoff,
    count(*) FILTER (listed_at < cutoff) AS n_train, count(*) FILTER (listed_at >= cutoff) AS n_test,
    count(*) FILTER (listed_at < cutoff AND y_pd = 1) AS train_defaults,
    count(*) FILTER (listed_at >= cutoff AND y_pd = 1) AS test_defaults
FROM (
    SELECT *, CAST(least(greatest(floor(n_dated * (1 - test_percent / 100)), 1), n_dated - 1) AS BIGINT) AS position,
        max(listed_at) FILTER (time_position = position) OVER (PARTITION BY test_percent) AS cutoff
    FROM (SELECT listed_at, y_pd, time_position, n_dated, unnest(range(10, 31, 10)) AS test_percent FROM dated)
    WHERE n_dated > 1
)
GROUP BY ALL
