WITH lifetimes AS (
    SELECT risk_grade, y_pd,
        CASE WHEN is_open THEN DATE '2024-01-01' ELSE CAST(parsed AS DATE) END - CAST(listed_at AS DATE) AS n_days
    FROM loans LEFT JOIN times ON written = closed_date WHERE is_open OR is_resolved
), months AS (
    SELECT risk_grade, CAST(ceil(n_days / 30) AS BIGINT) AS month,
        CAST(sum(count(*)) OVER (PARTITION BY risk_grade ORDER BY month DESC) AS BIGINT) AS n_at_risk,
        count(*) FILTER (y_pd = 1) AS n_defaults, count(*) FILTER (y_pd = 0) AS n_censored
    FROM lifetimes WHERE n_days >= 1 GROUP BY risk_grade, month
)
SELECT *, n_defaults / n_at_risk AS hazard,
    product(1 - hazard) OVER (PARTITION BY risk_grade ORDER BY month) AS survival
FROM months
