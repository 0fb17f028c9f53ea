-- The deviation of scores across trials within each fold, per study.
WITH completed AS (SELECT DISTINCT * FROM trials WHERE state = 'COMPLETE'),
cells AS (
    SELECT trial_id, dataset, model, method, fraction,
           generate_subscripts(fold_scores, 1)::INT - 1 AS fold, unnest(fold_scores) AS fold_score
    FROM completed
),
folds AS (
    SELECT dataset, model, method, fraction, fold, count(*) AS n, stddev_samp(fold_score) AS deviation
    FROM cells WHERE isfinite(fold_score) GROUP BY ALL HAVING n >= 2
)
SELECT dataset, model, method, fraction, count(*)::INT AS n_folds, sum(n)::BIGINT AS n_values,
       avg(deviation) AS sensitivity, max(deviation) AS max_deviation
FROM folds GROUP BY ALL
