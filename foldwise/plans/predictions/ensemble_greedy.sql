-- Greedy ensembles, found by first valuing every set of up to five models. A set is a bit mask.
WITH RECURSIVE predictions AS (
    SELECT DISTINCT * FROM oof_scores WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
cases AS (
    SELECT dataset, row_id, label, model, score FROM predictions
    QUALIFY count(*) OVER (PARTITION BY dataset, row_id, label) = count(DISTINCT model) OVER (PARTITION BY dataset)
),
models AS (
    SELECT dataset, model, 1 << (row_number() OVER (PARTITION BY dataset ORDER BY model) - 1) AS flag
    FROM cases GROUP BY dataset, model HAVING min(score) < max(score)
),
subsets AS (
    SELECT * FROM (SELECT dataset, unnest(range(1, 2 * max(flag))) AS mask FROM models GROUP BY dataset)
    WHERE bit_count(mask) <= 5
),
flagged AS (SELECT * FROM cases JOIN models USING (dataset, model)),
case_losses AS (
    SELECT dataset, mask, label, -ln(greatest(if(label = 1, avg(score), 1 - avg(score)), 1e-15)) AS loss
    FROM flagged JOIN subsets USING (dataset) WHERE mask & flag > 0 GROUP BY dataset, mask, row_id, label
),
losses AS (
    SELECT dataset, mask, list_avg([avg(loss) FILTER (label = 0), avg(loss) FILTER (label = 1)]) AS loss
    FROM case_losses GROUP BY dataset, mask
),
pairs AS (
    SELECT dataset, a.flag | b.flag AS pair, corr(a.score, b.score) AS r
    FROM flagged a JOIN flagged b USING (dataset, row_id, label) WHERE a.flag < b.flag GROUP BY ALL
),
diversities AS (
    SELECT dataset, mask, 1 - avg(r) AS spread FROM subsets JOIN pairs USING (dataset) WHERE mask & pair = pair GROUP BY ALL
),
valued AS MATERIALIZED (
    SELECT dataset, mask, loss, coalesce(spread, 0) AS diversity, 0.3 * diversity - 0.7 * loss AS objective
    FROM losses LEFT JOIN diversities USING (dataset, mask)
),
moves AS MATERIALIZED (
    SELECT *, mask - flag AS origin FROM valued JOIN models USING (dataset) WHERE mask & flag > 0
    QUALIFY row_number() OVER (PARTITION BY dataset, mask - flag ORDER BY round(objective, 9) DESC, model) = 1
),
path AS (
    SELECT * FROM moves WHERE origin = 0
    UNION ALL SELECT moves.* FROM path JOIN moves ON moves.dataset = path.dataset AND moves.origin = path.mask
)
SELECT dataset, bit_count(mask)::INT AS step, model, loss, diversity, objective FROM path
