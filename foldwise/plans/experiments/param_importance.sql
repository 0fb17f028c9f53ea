-- The share of score variation that each parameter explains.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND fraction = 100 AND method = 'bayes'
),
patterns AS (
    SELECT '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?' AS number,
           $$'([^']*)'\s*:\s*($$ || number || '|np\.(?:float|int)64\(\s*' || number
               || $$\s*\)|'[^']*'|True|False|None)$$ AS entry,
           '\s*\{\s*(?:' || entry || '\s*,\s*)*(?:' || entry || ')?\s*\}\s*' AS dictionary
),
texts AS (SELECT * FROM (SELECT DISTINCT params FROM scored), patterns WHERE regexp_full_match(params, dictionary)),
written AS (
    SELECT params, unnest(names) AS param, unnest(literals) AS literal, generate_subscripts(names, 1) AS place
    FROM (SELECT params, regexp_extract_all(params, entry, 1) AS names,
                 regexp_extract_all(params, entry, 2) AS literals FROM texts)
),
entries AS (
    SELECT params, param,
           CASE WHEN literal = 'None' THEN 'none' WHEN literal IN ('True', 'False') THEN 'boolean'
                WHEN literal[1] = '''' THEN 'text' ELSE 'number' END AS kind,
           CASE WHEN kind = 'number' THEN regexp_replace(literal, 'np\.\w+\(|\)', '', 'g')::DOUBLE END AS number_value,
           CASE WHEN kind IN ('text', 'boolean') THEN trim(literal, '''') END AS text_value
    FROM written QUALIFY place = max(place) OVER (PARTITION BY params, param)
),
binned AS (
    SELECT dataset, model, param, kind, text_value, score,
           5 * (rank() OVER (PARTITION BY dataset, model, param, kind ORDER BY number_value) - 1)
               // count(*) OVER (PARTITION BY dataset, model, param, kind) AS bin
    FROM scored JOIN entries USING (params)
),
means AS (SELECT *, avg(score) OVER (PARTITION BY dataset, model, param, kind, text_value, bin) AS bin_mean FROM binned),
shares AS (
    SELECT dataset, model, param, count(*) AS n_trials,
           if(min(score) = max(score), 0, round(var_pop(bin_mean) / var_pop(score), 9)) AS explained
    FROM means GROUP BY dataset, model, param
)
SELECT *, explained / nullif(sum(explained) OVER (PARTITION BY dataset, model), 0) AS importance FROM shares
