-- Box-plot statistics of the AUC per dataset and model.
SELECT dataset_id, model, dataset_name, count(*) AS n_rows, count(DISTINCT param_index) AS n_configs,
       avg(auc) AS mean, stddev_samp(auc) AS stddev, stddev_samp(auc) / sqrt(count(*)) AS stderr,
       min(auc) AS minimum, quantile_cont(auc, 0.25) AS q1, median(auc) AS median, quantile_cont(auc, 0.75) AS q3,
       max(auc) AS maximum, avg(fit_time) FILTER (isfinite(fit_time)) AS mean_fit_time
FROM bench_results LEFT JOIN bench_datasets USING (dataset_id)
WHERE isfinite(auc) GROUP BY dataset_id, model, dataset_name
