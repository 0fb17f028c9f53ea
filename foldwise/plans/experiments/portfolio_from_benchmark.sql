-- A portfolio by composite score under quotas per model.
WITH configs AS (
    SELECT model, param_index, count(*) AS n_evaluations, avg(auc) AS auc_mean, stddev_samp(auc) / avg(auc) AS cv
    FROM bench_results WHERE isfinite(auc) GROUP BY ALL HAVING count(*) >= 2 AND avg(auc) > 0
),
scored AS (
    SELECT *,
           0.7 * coalesce((auc_mean - min(auc_mean) OVER ()) / nullif(max(auc_mean) OVER () - min(auc_mean) OVER (), 0), 0)
           + 0.3 * (1 - coalesce((cv - min(cv) OVER ()) / nullif(max(cv) OVER () - min(cv) OVER (), 0), 0)) AS composite
    FROM configs
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(composite, 9) DESC, model, param_index) AS place,
           if(model = 'fast_forest', 'forest', model) AS pool
    FROM scored WHERE model NOT IN ('cat_trees', 'svm')
),
candidates AS (
    SELECT * FROM ranked
    QUALIFY row_number() OVER (PARTITION BY pool ORDER BY place)
            <= CASE WHEN pool = 'boost' THEN 15 WHEN pool IN ('gbm', 'forest') THEN 11 ELSE 10 END
    ORDER BY place LIMIT 70
),
kept AS (
    SELECT * FROM candidates JOIN (SELECT DISTINCT * FROM bench_params) USING (model, param_index)
    QUALIFY row_number() OVER (PARTITION BY model, n_trees, shrinkage, tree_depth, bag_fraction, node_size,
                               with_replacement, split_rule, k, distance, alpha, reg_lambda, svm_cost
                               ORDER BY place) = 1
)
SELECT (row_number() OVER (ORDER BY place))::INT AS position,
       model || '_top' || position || '_param' || param_index AS name,
       model, param_index, n_evaluations, auc_mean, cv, composite
FROM kept QUALIFY position <= 50
