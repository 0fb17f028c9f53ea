-- The size and share of every class of every dataset.
WITH classes AS (
    SELECT dataset, label, count(*) AS n_rows, (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS n_labelled
    FROM task_rows WHERE label IS NOT NULL GROUP BY dataset, label
)
SELECT *, (count(*) OVER w)::INT AS n_classes, min(n_rows) OVER w / n_labelled AS minority_share,
       max(n_rows) OVER w / min(n_rows) OVER w AS imbalance_ratio,
       -sum(n_rows / n_labelled * ln(n_rows / n_labelled)) OVER w AS class_entropy, n_rows / n_labelled AS share
FROM classes WINDOW w AS (PARTITION BY dataset)
