-- The mean over models of each row's relative rank.
WITH ranked AS (
    SELECT dataset, row_id, (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY dataset, model) AS share
    FROM (SELECT DISTINCT * FROM oof_scores WHERE isfinite(score))
    WINDOW w AS (PARTITION BY dataset, model ORDER BY score)
)
SELECT dataset, row_id, count(*)::INT AS n_models, avg(share) AS rank_score FROM ranked GROUP BY dataset, row_id
