SELECT risk_grade, term_months, count(*) FILTER (y_pd = 1 AND side = 'train') AS train_defaults,
    avg(y_lgd) FILTER (y_pd = 1 AND side = 'train') AS train_lgd,
    CASE WHEN train_defaults >= 200 THEN train_lgd ELSE (SELECT lgd FROM portfolio) END AS lgd_pred,
    train_defaults < 200 AS used_fallback, count(*) FILTER (y_pd = 1 AND side = 'test') AS test_defaults,
    avg(y_lgd) FILTER (y_pd = 1 AND side = 'test') AS test_lgd
FROM split GROUP BY risk_grade, term_months
