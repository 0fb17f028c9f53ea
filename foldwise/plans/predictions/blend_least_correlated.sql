-- The best model blended with the least correlated of the next four.
WITH predictions AS (
    SELECT DISTINCT * FROM oof_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
cases AS (
    SELECT dataset, row_id, label, model, score FROM predictions
    QUALIFY count(*) OVER (PARTITION BY dataset, row_id, label) = count(DISTINCT model) OVER (PARTITION BY dataset)
),
merits AS (
    SELECT dataset, model, count(*) AS n_cases,
           list_avg([avg((s >= 0.5)::INT) FILTER (label = 1), avg((s < 0.5)::INT) FILTER (label = 0)]) AS merit
    FROM (SELECT *, round(score, 9) AS s FROM cases) GROUP BY dataset, model
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY round(merit, 9) DESC, model) AS place FROM merits),
placed AS (SELECT * FROM cases JOIN ranked USING (dataset, model)),
pairs AS (
    SELECT dataset, label, b.model AS partner, a.score AS own, b.score AS other, round(0.7 * own + 0.3 * other, 9) AS s
    FROM placed a JOIN placed b USING (dataset, row_id, label) WHERE a.place = 1 AND b.place BETWEEN 2 AND 5
),
blends AS (
    SELECT dataset, partner, corr(own, other) AS correlation,
           list_avg([avg((s >= 0.5)::INT) FILTER (label = 1), avg((s < 0.5)::INT) FILTER (label = 0)]) AS blend_score
    FROM pairs GROUP BY dataset, partner HAVING min(own) < max(own) AND min(other) < max(other)
),
chosen AS (
    SELECT * FROM blends QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY round(correlation, 9), partner) = 1
)
SELECT dataset, n_cases, model AS champion, partner, correlation, merit AS champion_score, blend_score
FROM ranked LEFT JOIN chosen USING (dataset) WHERE place = 1
