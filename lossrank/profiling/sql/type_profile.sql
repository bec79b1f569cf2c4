SELECT kind, count(*) AS n_columns, avg(fill_rate) AS mean_fill_rate, min(fill_rate) AS lowest_fill_rate
FROM fill_rates GROUP BY kind
