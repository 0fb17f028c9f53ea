-- The median or commonest value of each parameter among the datasets' winners.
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
winners AS (
    SELECT model, params FROM scored SEMI JOIN texts USING (params)
    QUALIFY row_number() OVER (PARTITION BY dataset, model ORDER BY score DESC, trial_no, trial_id) = 1
),
votes AS (
    SELECT model, param, number_value AS x, if(kind = 'none', 'None', text_value) AS word,
           count(*) OVER (PARTITION BY model, param, kind, number_value, text_value) AS times
    FROM winners JOIN entries USING (params)
)
SELECT model, param, count(*) AS n_winners,
       CASE WHEN count(x) < count(*) THEN first(x ORDER BY times DESC, x NULLS LAST, word)
            WHEN bool_and(x = trunc(x)) THEN trunc(median(x)) ELSE median(x) END AS number_value,
       first(word ORDER BY times DESC, x NULLS LAST, word) AS text_value
FROM votes GROUP BY model, param
