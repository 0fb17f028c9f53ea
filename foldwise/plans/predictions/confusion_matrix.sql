-- Rows by actual and predicted class.
WITH predictions AS (
    SELECT DISTINCT * FROM oof_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
)
SELECT dataset, model, label, (score >= 0.5)::INT AS prediction, count(*) AS n_rows FROM predictions GROUP BY ALL
