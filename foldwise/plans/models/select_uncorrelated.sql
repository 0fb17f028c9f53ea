-- Constant features, and features that nearly repeat an earlier one.
WITH cells AS (
    SELECT dataset, row_id, position::INT AS position, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT *, unnest(features) AS raw, generate_subscripts(features, 1) AS position FROM task_rows)
),
positions AS (
    SELECT dataset, position, var_samp(x) * (min(x) < max(x))::INT AS variance FROM cells GROUP BY ALL
),
pairs AS (
    SELECT a.dataset, a.position, b.position AS partner, abs(corr(a.x, b.x)) AS max_corr
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND b.position < a.position
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
),
strongest AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY dataset, position ORDER BY round(max_corr, 9) DESC, partner) = 1
)
SELECT dataset, position, variance, max_corr, partner,
       CASE WHEN coalesce(variance, 0) = 0 THEN 'constant' WHEN max_corr > 0.95 THEN 'correlated'
            ELSE 'kept' END AS verdict
FROM positions LEFT JOIN strongest USING (dataset, position)
