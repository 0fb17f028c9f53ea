-- The gain from changing one parameter of the untuned settings.
WITH scored AS (
    SELECT DISTINCT * FROM trials
    WHERE state = 'COMPLETE' AND isfinite(score) AND fraction = 100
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
settings AS (
    SELECT params, list(param ORDER BY param) AS names,
           list(concat(kind, ':', number_value + 0, text_value) ORDER BY param) AS literals
    FROM entries GROUP BY params
),
untuned AS (
    SELECT * FROM scored WHERE method = 'default' QUALIFY trial_id = min(trial_id) OVER (PARTITION BY dataset, model)
),
bests AS (SELECT dataset, model, max(score) AS best FROM scored GROUP BY ALL),
sweeps AS (
    SELECT dataset, model, s.trial_id, s.score, b.score AS base,
           [s.names[i] FOR i IN range(1, len(s.names) + 1) IF s.literals[i] <> b.literals[i]] AS changed
    FROM (SELECT * FROM scored JOIN settings USING (params) WHERE method = 'sweep') s
    JOIN (SELECT * FROM untuned JOIN settings USING (params)) b USING (dataset, model, names)
)
SELECT dataset, model, changed[1] AS param, count(*) AS n_trials,
       first(trial_id ORDER BY score DESC, trial_id) AS best_trial_id, greatest(max(score) - base, 0) AS gain,
       gain / nullif(best - base, 0) AS share
FROM sweeps JOIN bests USING (dataset, model) WHERE len(changed) = 1 GROUP BY dataset, model, param, base, best
