-- The Gini score of every feature under each encoding, from the rank sum of the positives.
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
texts AS (
    SELECT label, column_name,
           CASE WHEN raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['purpose', 'housing', 'savings', 'employer', 'sex']) AS column_name,
                 unnest([purpose, housing, savings, employer, sex]::VARCHAR[]) AS raw
          FROM labelled)
),
filled AS (SELECT label, column_name, coalesce(x, median(x) OVER (PARTITION BY column_name), 0) AS x FROM numbers),
cuts AS (SELECT column_name, quantile_cont(x, [0.2, 0.4, 0.6, 0.8]) AS edges FROM filled GROUP BY column_name),
encoded AS (
    SELECT column_name, 'missing_flag' AS encoding, label, (x IS NULL)::INT::DOUBLE AS v FROM numbers
    UNION ALL SELECT column_name, 'missing_flag', label, (x IS NULL)::INT FROM texts
    UNION ALL SELECT column_name, 'raw', label, x FROM numbers WHERE x IS NOT NULL
    UNION ALL SELECT column_name, 'binned', label, len([e FOR e IN edges IF round(e, 6) <= round(x, 6)])
              FROM filled JOIN cuts USING (column_name)
    UNION ALL SELECT column_name, 'frequency', label, count(*) OVER (PARTITION BY column_name, x) FROM filled
    UNION ALL SELECT column_name, 'frequency', label, count(*) OVER (PARTITION BY column_name, x)
              FROM texts WHERE x IS NOT NULL
    UNION ALL SELECT column_name, 'code', label, dense_rank() OVER (PARTITION BY column_name ORDER BY x)
              FROM texts WHERE x IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM encoded
    WINDOW w AS (PARTITION BY column_name, encoding ORDER BY v)
)
SELECT column_name, encoding, count(*) AS n_rows,
       coalesce(abs(2 * (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
                    / nullif(sum(label) * sum(1 - label), 0) - 1), 0) AS gini
FROM ranked GROUP BY column_name, encoding
