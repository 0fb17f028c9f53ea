-- Each model's best configurations by a score that rewards many datasets.
WITH means AS (
    SELECT model, param_index, dataset_id, avg(acc) AS acc FROM bench_results
    WHERE isfinite(acc) AND isfinite(auc) GROUP BY ALL
),
configs AS (
    SELECT model, param_index, count(*) AS n_datasets, avg(acc) AS mean_acc, median(acc) AS middle,
           stddev_samp(acc) AS deviation
    FROM means GROUP BY ALL
),
scored AS (
    SELECT *, 0.6 * mean_acc + 0.4 * middle + 0.03 * ln(n_datasets)
              - 0.8 * coalesce(deviation, median(deviation) OVER (PARTITION BY model), 0) AS score
    FROM configs
),
ranked AS (SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, n_datasets DESC, param_index) AS place FROM scored),
different AS (
    SELECT * FROM ranked JOIN (SELECT DISTINCT * FROM bench_params) USING (model, param_index)
    QUALIFY row_number() OVER (PARTITION BY model, n_trees, shrinkage, tree_depth, bag_fraction, node_size,
                               with_replacement, split_rule, k, distance, alpha, reg_lambda, svm_cost
                               ORDER BY place) = 1
),
eligible AS (
    SELECT * FROM different QUALIFY n_datasets > 1 OR row_number() OVER (PARTITION BY model, n_datasets ORDER BY place) <= 4
)
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY place))::INT AS position,
       param_index, n_datasets, mean_acc, score
FROM eligible QUALIFY position <= CASE WHEN model IN ('boost', 'gbm', 'knn') THEN 8 WHEN model = 'elastic_net' THEN 6 END
