-- Finite fold scores in long form.
WITH completed AS (SELECT DISTINCT * FROM trials WHERE state = 'COMPLETE'),
cells AS (
    SELECT trial_id, dataset, model, method, fraction,
           generate_subscripts(fold_scores, 1)::INT - 1 AS fold, unnest(fold_scores) AS fold_score
    FROM completed
)
SELECT * FROM cells WHERE isfinite(fold_score)
