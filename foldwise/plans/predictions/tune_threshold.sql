-- The candidate threshold with the best balanced accuracy, per model and grid.
WITH predictions AS (
    SELECT DISTINCT * FROM oof_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
grids AS (
    SELECT dataset, model,
           quantile_cont(score, [0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50,
                                 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95]) AS own
    FROM predictions GROUP BY dataset, model
),
candidates AS (
    SELECT dataset, model, 'quantile' AS grid, round(unnest(own), 9) AS threshold FROM grids
    UNION SELECT dataset, model, 'fixed', unnest(range(20, 81, 5)) / 100 FROM grids
),
judged AS (
    SELECT dataset, model, grid, threshold,
           list_avg([avg((score >= threshold)::INT) FILTER (label = 1),
                     avg((score < threshold)::INT) FILTER (label = 0)]) AS balanced_accuracy,
           count(*) FILTER (score >= threshold) AS n_predicted
    FROM predictions JOIN candidates USING (dataset, model) GROUP BY dataset, model, grid, threshold
)
SELECT * FROM judged
QUALIFY row_number() OVER (PARTITION BY dataset, model, grid ORDER BY round(balanced_accuracy, 9) DESC, threshold) = 1
