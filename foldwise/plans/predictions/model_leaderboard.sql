-- Models ranked by balanced accuracy; the AUC is from the rank sum of the positives.
WITH predictions AS (
    SELECT DISTINCT * FROM oof_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank,
           -ln(greatest(if(label = 1, score, 1 - score), 1e-15)) AS loss
    FROM predictions WINDOW w AS (PARTITION BY dataset, model ORDER BY score)
),
measured AS (
    SELECT dataset, model, count(*) AS n_rows,
           list_avg([avg((score >= 0.5)::INT) FILTER (label = 1), avg((score < 0.5)::INT) FILTER (label = 0)])
               AS balanced_accuracy,
           (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
           avg(loss) AS log_loss,
           list_avg([avg(loss) FILTER (label = 0), avg(loss) FILTER (label = 1)]) AS balanced_log_loss,
           avg((score - label) ^ 2) AS brier
    FROM ranked GROUP BY dataset, model
)
SELECT *, (row_number() OVER (PARTITION BY dataset ORDER BY round(balanced_accuracy, 9) DESC, model))::INT AS position
FROM measured
