-- Benchmark parameters under this library's setting names.
WITH known AS (
    SELECT DISTINCT *,
           CASE WHEN model IN ('boost', 'gbm', 'cat_trees') THEN 'boosting'
                WHEN model IN ('forest', 'fast_forest') THEN 'forest'
                WHEN model = 'elastic_net' THEN 'logistic'
                WHEN model IN ('knn', 'svm') THEN model END AS family
    FROM bench_params
)
SELECT model, param_index, family,
       CASE WHEN family IN ('boosting', 'forest') THEN n_trees END AS n_estimators,
       CASE WHEN family = 'boosting' THEN shrinkage END AS learning_rate,
       CASE WHEN family = 'boosting' THEN tree_depth END AS max_depth,
       CASE WHEN family = 'boosting' THEN bag_fraction END AS subsample,
       CASE WHEN family IN ('boosting', 'forest') THEN node_size END AS min_samples_leaf,
       CASE WHEN family = 'forest' THEN with_replacement END AS bootstrap,
       CASE WHEN family = 'knn' THEN k END AS n_neighbors,
       CASE WHEN family <> 'knn' OR distance IS NULL THEN NULL WHEN distance = 1 THEN 'manhattan'
            WHEN distance = 2 THEN 'euclidean' ELSE 'minkowski' END AS metric,
       CASE WHEN metric = 'minkowski' THEN distance END AS p,
       CASE WHEN family <> 'logistic' OR alpha IS NULL THEN NULL WHEN alpha = 0 THEN 'l2'
            WHEN alpha = 1 THEN 'l1' ELSE 'elasticnet' END AS penalty,
       CASE WHEN penalty = 'elasticnet' THEN alpha END AS l1_ratio,
       CASE WHEN family = 'logistic' THEN if(isfinite(reg_lambda) AND reg_lambda > 0, 1 / reg_lambda, 1)
            WHEN family = 'svm' THEN svm_cost END AS c
FROM known WHERE family IS NOT NULL
