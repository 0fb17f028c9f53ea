-- The best score at each share of the data.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score)
),
bests AS (
    SELECT dataset, model, method,
           max(score) FILTER (fraction = 25) AS best_25, max(score) FILTER (fraction = 50) AS best_50,
           max(score) FILTER (fraction = 75) AS best_75, max(score) FILTER (fraction = 100) AS best_100
    FROM scored GROUP BY dataset, model, method
)
SELECT *, best_25 / nullif(best_100, 0) AS ratio_25, best_50 / nullif(best_100, 0) AS ratio_50,
       best_75 / nullif(best_100, 0) AS ratio_75, list_avg([best_25, best_50, best_75, best_100]) AS row_mean
FROM bests WHERE coalesce(best_25, best_50, best_75) IS NOT NULL
