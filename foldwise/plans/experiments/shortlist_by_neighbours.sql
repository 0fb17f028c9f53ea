-- Configurations ranked by the votes of the three nearest known datasets.
WITH means AS (
    SELECT model, param_index, dataset_id, avg(acc) AS acc FROM bench_results WHERE isfinite(acc) GROUP BY ALL
),
profiles AS (
    SELECT dataset_id, dataset_id IN (SELECT dataset_id FROM means) AS is_known,
           [n_features, n_samples, least(positive_share, 1 - positive_share),
            n_skew_pos, n_skew_neg]::DOUBLE[] AS profile
    FROM bench_datasets
),
cells AS (
    SELECT dataset_id, is_known, axis, if(isfinite(raw), raw, 0) AS x
    FROM (SELECT *, unnest(profile) AS raw, generate_subscripts(profile, 1) AS axis FROM profiles)
),
scales AS (SELECT axis, if(min(x) = max(x), 1, stddev_pop(x)) AS spread FROM cells WHERE is_known GROUP BY axis),
distances AS (
    SELECT t.dataset_id AS target, k.dataset_id, sqrt(sum(((t.x - k.x) / spread) ^ 2)) AS distance
    FROM cells t JOIN cells k USING (axis) JOIN scales USING (axis) WHERE k.is_known AND NOT t.is_known GROUP BY ALL
),
nearest AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY target ORDER BY round(distance, 9), dataset_id) <= 3
),
ballots AS (
    SELECT * FROM means
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY round(acc, 9) DESC, model, param_index) <= 10
),
tally AS (SELECT target, model, param_index, count(*)::INT AS votes FROM nearest JOIN ballots USING (dataset_id) GROUP BY ALL)
SELECT target AS dataset_id,
       (row_number() OVER (PARTITION BY target ORDER BY votes DESC, model, param_index))::INT AS position,
       model, param_index, votes
FROM tally QUALIFY position <= 5
