-- The numeric features ranked by mutual information and by chi-square.
WITH labelled AS (SELECT *, (defaulted = 'yes')::INT AS label FROM loans WHERE defaulted IN ('no', 'yes')),
numbers AS (
    SELECT label, column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                         'amount_gross', 'debt_ratio', 'on_time_pct', 'balance']) AS column_name,
                 unnest([age, term_months, dependents, bureau_score, income, amount, amount_gross,
                         debt_ratio, on_time_pct, balance]::DOUBLE[]) AS raw
          FROM labelled)
),
filled AS (SELECT label, column_name, coalesce(x, median(x) OVER (PARTITION BY column_name), 0) AS x FROM numbers),
cuts AS (SELECT column_name, quantile_cont(x, [0.2, 0.4, 0.6, 0.8]) AS edges FROM filled GROUP BY column_name),
binned AS (
    SELECT column_name, label, len([e FOR e IN edges IF round(e, 6) <= round(x, 6)]) AS bin
    FROM filled JOIN cuts USING (column_name)
),
classes AS (
    SELECT column_name, min(x) AS lowest, sum(x) AS observed,
           sum(sum(x)) OVER w * count(*) / sum(count(*)) OVER w AS expected
    FROM filled GROUP BY column_name, label WINDOW w AS (PARTITION BY column_name)
),
scores AS (
    SELECT 'mutual_info' AS method, column_name,
           ln(2) * (entropy(bin) + entropy(label) - entropy(2 * bin + label)) AS score
    FROM binned GROUP BY column_name
    UNION ALL
    SELECT 'chi2', column_name, CASE WHEN min(lowest) >= 0 THEN sum((observed - expected) ^ 2 / nullif(expected, 0)) END
    FROM classes GROUP BY column_name
),
placed AS (
    SELECT *, list_position(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                             'amount_gross', 'debt_ratio', 'on_time_pct', 'balance'], column_name) AS place
    FROM scores
)
SELECT method, column_name, score,
       CASE WHEN score IS NOT NULL
            THEN (row_number() OVER (PARTITION BY method ORDER BY round(score, 9) DESC NULLS LAST, place))::INT
            END AS position,
       coalesce(position <= 5, false) AS selected
FROM placed
