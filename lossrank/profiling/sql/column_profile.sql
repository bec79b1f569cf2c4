SELECT column_name, position, kind, count(*) - count(value) AS n_missing, n_missing / count(*) AS missing_rate,
    count(DISTINCT value) AS n_distinct, row_number() OVER (ORDER BY n_missing DESC, column_name) AS missing_rank
FROM (
    SELECT *,
        CASE WHEN kind = 'text' THEN cell WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT LIKE '%nan' THEN cell END AS value
    FROM loan_cells JOIN loan_columns USING (column_name)
)
GROUP BY column_name, position, kind
