WITH members AS (
    SELECT 'all' AS scope, NULL AS borrower_region, listed_at, y_pd FROM cohort
    UNION ALL SELECT 'region', borrower_region, listed_at, y_pd FROM cohort
), portfolios AS (
    SELECT scope, borrower_region, count(*) AS n_rows, count(listed_at) AS n_dated, sum(y_pd) AS n_defaults,
        list(listed_at ORDER BY listed_at NULLS LAST) AS sorted_times
    FROM members GROUP BY ALL
), plans AS (
    SELECT *, sorted_times[least(greatest(n_dated * 4 // 5, 1), n_dated - 1) + 1] AS time_cutoff,
        list_position(sorted_times, time_cutoff) - 1 AS n_earlier,
        CASE WHEN n_dated >= 200 AND n_earlier >= 100 AND n_dated - n_earlier >= 100 THEN 'temporal'
            WHEN n_defaults = 1 OR n_rows - n_defaults = 1 THEN 'refused' ELSE 'stratified' END AS method
    FROM portfolios
)
SELECT scope, borrower_region, n_rows, n_dated, method, CASE method WHEN 'temporal' THEN time_cutoff END AS cutoff,
    CASE method WHEN 'temporal' THEN n_earlier WHEN 'stratified' THEN n_rows * 4 // 5 END AS n_train,
    CASE method WHEN 'temporal' THEN n_dated ELSE n_rows END - n_train AS n_test
FROM plans
