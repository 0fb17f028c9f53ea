-- Quantiles of each numeric parameter among a study's best trials.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND fraction = 100 AND method IN ('random', 'bayes')
),
good AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY dataset, model, method ORDER BY score DESC, trial_no, trial_id)
            <= greatest(5, ceil(count(*) OVER (PARTITION BY dataset, model, method) / 5))
),
patterns AS (
    SELECT '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?' AS number,
           $$'([^']*)'\s*:\s*($$ || number || '|np\.(?:float|int)64\(\s*' || number
               || $$\s*\)|'[^']*'|True|False|None)$$ AS entry,
           '\s*\{\s*(?:' || entry || '\s*,\s*)*(?:' || entry || ')?\s*\}\s*' AS dictionary
),
texts AS (SELECT * FROM (SELECT DISTINCT params FROM good), patterns WHERE regexp_full_match(params, dictionary)),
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
)
SELECT dataset, model, method, param, count(*) AS n_values,
       if(n_values < 3, min(number_value), quantile_cont(number_value, 0.05)) AS q05, median(number_value) AS q50,
       if(n_values < 3, max(number_value), quantile_cont(number_value, 0.95)) AS q95
FROM good JOIN entries USING (params) WHERE kind = 'number' GROUP BY dataset, model, method, param
