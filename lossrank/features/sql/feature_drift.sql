WITH deciles AS (
    SELECT column_name, [sorted[(len(sorted) * step + 9) // 10] FOR step IN range(1, 10)] AS edges
    FROM (
        SELECT column_name, list(number ORDER BY number) AS sorted
        FROM split_cells WHERE side = 'train' AND number IS NOT NULL GROUP BY column_name
    )
), bins AS (
    SELECT column_name,
        CASE WHEN kind <> 'numeric' THEN cell
            WHEN number IS NOT NULL THEN CAST(len([edge FOR edge IN edges IF edge < number]) AS VARCHAR) END AS bin,
        count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test
    FROM split_cells LEFT JOIN deciles USING (column_name) WHERE role IN ('numeric', 'categorical') GROUP BY ALL
), shares AS (
    SELECT *, greatest(n_train / sum(n_train) OVER (PARTITION BY column_name), 0.0001) AS earlier,
        greatest(n_test / sum(n_test) OVER (PARTITION BY column_name), 0.0001) AS later
    FROM bins
)
SELECT column_name, count(*) AS n_bins, sum((earlier - later) * ln(earlier / later)) AS psi
FROM shares GROUP BY column_name HAVING count(bin) FILTER (n_train > 0) > 0
