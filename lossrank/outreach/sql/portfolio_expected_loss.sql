SELECT ['segment', 'grade', 'total'][1 + grouping(risk_grade) + grouping(term_months)] AS level,
    risk_grade, term_months,
    count(*) AS n_accounts, sum(ead) AS total_ead, sum(el_pred) AS total_el, avg(pd_pred) AS mean_pd,
    CASE WHEN total_ead > 0 THEN total_el / total_ead END AS loss_rate
FROM open_book GROUP BY ROLLUP (risk_grade, term_months) HAVING count(*) > 0
