-- Mean ranks of three search methods and the Friedman test with tie correction.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND fraction = 100 AND method IN ('random', 'grid', 'bayes')
),
results AS (SELECT model, dataset, method, max(score) AS result FROM scored GROUP BY ALL),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY model, dataset, result) AS ties,
           rank() OVER (PARTITION BY model, dataset ORDER BY result DESC) + (ties - 1) / 2 AS place
    FROM results QUALIFY count(*) OVER (PARTITION BY model, dataset) = 3
),
methods AS (
    SELECT model, method, count(*) AS n_datasets, avg(place) AS mean_rank, sum(ties * ties - 1) AS tie_term
    FROM ranked GROUP BY model, method
),
tested AS (
    SELECT model, method, n_datasets, mean_rank,
           n_datasets * sum((mean_rank - 2) ^ 2) OVER w / nullif(1 - sum(tie_term) OVER w / (24 * n_datasets), 0) AS chi2
    FROM methods WINDOW w AS (PARTITION BY model)
)
SELECT *, if(exp(-chi2 / 2) < 1e-9, 0, exp(-chi2 / 2)) AS p_value FROM tested
