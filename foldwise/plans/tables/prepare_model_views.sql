-- The linear and tree design matrices of new loans, in coordinate form.
WITH arrivals AS (SELECT DISTINCT * FROM new_loans),
train AS (
    SELECT column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                         'amount_gross', 'debt_ratio', 'on_time_pct', 'balance']) AS column_name,
                 unnest([age, term_months, dependents, bureau_score, income, amount, amount_gross,
                         debt_ratio, on_time_pct, balance]::DOUBLE[]) AS raw
          FROM loans)
),
arrived AS (
    SELECT row_id, column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                         'amount_gross', 'debt_ratio', 'on_time_pct', 'balance']) AS column_name,
                 unnest([age, term_months, dependents, bureau_score, income, amount, amount_gross,
                         debt_ratio, on_time_pct, balance]::DOUBLE[]) AS raw
          FROM arrivals)
),
train_texts AS (
    SELECT column_name,
           CASE WHEN raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['purpose', 'housing', 'savings', 'employer', 'sex']) AS column_name,
                 unnest([purpose, housing, savings, employer, sex]::VARCHAR[]) AS raw
          FROM loans)
),
arrived_texts AS (
    SELECT row_id, column_name,
           CASE WHEN raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['purpose', 'housing', 'savings', 'employer', 'sex']) AS column_name,
                 unnest([purpose, housing, savings, employer, sex]::VARCHAR[]) AS raw
          FROM arrivals)
),
places AS (
    SELECT unnest(range(15)) AS place,
           unnest(['age', 'term_months', 'dependents', 'bureau_score', 'income', 'amount',
                   'amount_gross', 'debt_ratio', 'on_time_pct', 'balance', 'purpose', 'housing',
                   'savings', 'employer', 'sex']) AS column_name
),
learned AS (SELECT column_name, median(x) AS middle, min(x) AS low, max(x) AS high FROM train GROUP BY column_name),
numbers AS (SELECT * FROM arrived JOIN learned USING (column_name) JOIN places USING (column_name)),
codes AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS code,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x) = 1 AS is_mode
    FROM train_texts WHERE x IS NOT NULL GROUP BY column_name, x
),
slots AS (
    SELECT column_name, x, 9 + row_number() OVER (ORDER BY place, x) AS slot
    FROM (SELECT DISTINCT column_name, coalesce(x, 'missing') AS x FROM train_texts) JOIN places USING (column_name)
)
SELECT row_id, 'tree' AS view_name, column_name, place AS slot, coalesce(x, middle) AS value FROM numbers
UNION ALL
SELECT row_id, 'linear', column_name, place, (coalesce(x, middle) - low) / if(low = high, 1, high - low) FROM numbers
UNION ALL
SELECT row_id, 'tree', a.column_name, place, coalesce(if(a.x IS NULL, m.code, c.code), -1)
FROM arrived_texts a JOIN places USING (column_name) LEFT JOIN codes c USING (column_name, x)
LEFT JOIN codes m ON m.column_name = a.column_name AND m.is_mode
UNION ALL
SELECT row_id, 'linear', a.column_name, slot, (slot IS NOT NULL)::INT
FROM arrived_texts a LEFT JOIN slots s ON s.column_name = a.column_name AND s.x = coalesce(a.x, 'missing')
