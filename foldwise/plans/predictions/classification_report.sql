-- Precision, recall and F1 per class, with their plain and weighted means.
WITH predictions AS (
    SELECT DISTINCT * FROM oof_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
counts AS (
    SELECT dataset, model, c::VARCHAR AS line, count(*) FILTER (label = c) AS support,
           count(*) FILTER ((score >= 0.5)::INT = c) AS n_predicted,
           count(*) FILTER (label = c AND (score >= 0.5)::INT = c) AS n_correct
    FROM (SELECT *, unnest([0, 1]) AS c FROM predictions) GROUP BY dataset, model, c
    HAVING support + n_predicted > 0
),
classes AS (
    SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS "precision",
           if(support = 0, 0, n_correct / support) AS recall, 2 * n_correct / (support + n_predicted) AS f1
    FROM counts
),
weighted AS (SELECT *, unnest(['macro', 'weighted']) AS title, unnest([1, support]) AS w FROM classes)
SELECT * FROM classes
UNION ALL
SELECT dataset, model, title, sum(support)::BIGINT, sum(n_predicted)::BIGINT, sum(n_correct)::BIGINT,
       sum(w * "precision") / sum(w), sum(w * recall) / sum(w), sum(w * f1) / sum(w)
FROM weighted GROUP BY dataset, model, title
