-- Selection rates per cohort and their parity.
WITH rates AS (
    SELECT dataset, model, cohort, count(*) AS n_rows, count(*) FILTER (score >= 0.5) AS n_selected,
           n_selected / n_rows AS selection_rate
    FROM (SELECT DISTINCT * FROM oof_scores)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND cohort IS NOT NULL
    GROUP BY dataset, model, cohort
)
SELECT *, min(selection_rate) OVER w / nullif(max(selection_rate) OVER w, 0) AS parity_ratio,
       round(parity_ratio, 9) >= 0.8 AS is_fair
FROM rates WINDOW w AS (PARTITION BY dataset, model)
