-- Counts of every loan feature, and moments and quartiles of the numeric ones.
WITH numbers AS (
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
texts AS (
    SELECT column_name,
           CASE WHEN raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['purpose', 'housing', 'savings', 'employer', 'sex']) AS column_name,
                 unnest([purpose, housing, savings, employer, sex]::VARCHAR[]) AS raw
          FROM loans)
),
counts AS (
    SELECT column_name, x IS NULL AS is_missing, count(*) AS n FROM numbers GROUP BY column_name, x
    UNION ALL
    SELECT column_name, x IS NULL, count(*) FROM texts GROUP BY column_name, x
),
tallies AS (
    SELECT column_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (is_missing), 0)::BIGINT AS n_missing,
           count(*) FILTER (NOT is_missing) AS n_distinct, coalesce(max(n) FILTER (NOT is_missing), 0) AS top_count
    FROM counts GROUP BY column_name
),
shapes AS (
    SELECT column_name, count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM numbers GROUP BY column_name
)
SELECT * FROM tallies LEFT JOIN shapes USING (column_name)
