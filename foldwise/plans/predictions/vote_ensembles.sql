-- Soft and hard votes of each dataset's five best models.
WITH predictions AS (
    SELECT DISTINCT * FROM oof_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
merits AS (
    SELECT dataset, model,
           list_avg([avg((score >= 0.5)::INT) FILTER (label = 1), avg((score < 0.5)::INT) FILTER (label = 0)]) AS b
    FROM predictions GROUP BY dataset, model
),
members AS (SELECT * FROM merits QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY round(b, 9) DESC, model) <= 5)
SELECT dataset, row_id, count(*)::INT AS n_members, avg(score) AS soft,
       sum(b * score) / nullif(sum(b), 0) AS soft_weighted, sum(exp(10 * b) * score) / sum(exp(10 * b)) AS soft_softmax,
       (2 * count(*) FILTER (score >= 0.5) > count(*))::INT AS hard,
       (round(sum(if(score >= 0.5, b, 0)), 9) > round(sum(if(score < 0.5, b, 0)), 9))::INT AS hard_weighted
FROM predictions JOIN members USING (dataset, model) GROUP BY dataset, row_id
