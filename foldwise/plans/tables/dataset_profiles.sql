-- Size, missing values, skew and class balance of every dataset.
WITH cells AS (
    SELECT dataset, row_id, position::INT AS position, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT *, unnest(features) AS raw, generate_subscripts(features, 1) AS position FROM task_rows)
),
sizes AS (SELECT dataset, count(*) AS n_samples, max(len(features))::INT AS n_features FROM task_rows GROUP BY dataset),
positions AS (
    SELECT dataset, 1 - count(x) / n_samples AS missing, CASE WHEN min(x) < max(x) THEN skewness(x) END AS skew
    FROM cells JOIN sizes USING (dataset) GROUP BY dataset, position, n_samples
),
shapes AS (
    SELECT dataset, avg(missing) AS missing_mean, max(missing) AS missing_max,
           (count(*) FILTER (skew > 1))::INT AS n_skew_pos, (count(*) FILTER (skew < -1))::INT AS n_skew_neg
    FROM positions GROUP BY dataset
),
shares AS (
    SELECT dataset, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
    FROM task_rows WHERE label IS NOT NULL GROUP BY dataset, label
),
classes AS (
    SELECT dataset, count(*)::INT AS n_classes, min(share) AS minority_share,
           max(share) / min(share) AS imbalance_ratio, -sum(share * ln(share)) AS class_entropy
    FROM shares GROUP BY dataset
)
SELECT sizes.*, missing_mean, missing_max, coalesce(n_skew_pos, 0) AS n_skew_pos,
       coalesce(n_skew_neg, 0) AS n_skew_neg, log10(nullif(n_features, 0) / n_samples) AS log_ratio,
       coalesce(n_classes, 0) AS n_classes, minority_share, imbalance_ratio, class_entropy
FROM sizes LEFT JOIN shapes USING (dataset) LEFT JOIN classes USING (dataset)
