-- Configurations ranked by past results, weighted by the similarity of the datasets.
WITH means AS (
    SELECT model, param_index, dataset_id, avg(acc) AS acc FROM bench_results WHERE isfinite(acc) GROUP BY ALL
),
profiles AS (
    SELECT dataset_id, dataset_id IN (SELECT dataset_id FROM means) AS is_known,
           [log10(greatest(n_samples, 1)), log10(greatest(n_features, 1)), log10(greatest(n_cat_features, 1)),
            missing_share, stump_score, bayes_score, nn_score, mean_mi, class_entropy, pca_ratio]::DOUBLE[] AS profile
    FROM bench_datasets
),
cells AS (
    SELECT dataset_id, is_known, axis, if(isfinite(raw), raw, 0) AS x
    FROM (SELECT *, unnest(profile) AS raw, generate_subscripts(profile, 1) AS axis FROM profiles)
),
scales AS (SELECT axis, if(min(x) = max(x), 1, stddev_pop(x)) AS spread FROM cells WHERE is_known GROUP BY axis),
distances AS (
    SELECT t.dataset_id AS target, k.dataset_id, sqrt(sum(((t.x - k.x) / spread) ^ 2)) AS distance
    FROM cells t JOIN cells k USING (axis) JOIN scales USING (axis) WHERE k.is_known AND NOT t.is_known GROUP BY ALL
),
predictions AS (
    SELECT target, model, param_index, sum(acc / (distance + 1e-6)) / sum(1 / (distance + 1e-6)) AS predicted,
           count(*) AS n_datasets
    FROM means JOIN distances USING (dataset_id) GROUP BY ALL
)
SELECT target AS dataset_id,
       (row_number() OVER (PARTITION BY target ORDER BY round(predicted, 9) DESC, model, param_index))::INT AS position,
       model, param_index, predicted, n_datasets
FROM predictions QUALIFY position <= 12
