-- New loans scaled by the standard, min-max and robust statistics of the training table.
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
learned AS (
    SELECT column_name, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high,
           median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM train GROUP BY column_name
)
SELECT row_id, column_name, (x - mean) / if(low = high, 1, deviation) AS standard,
       (x - low) / if(low = high, 1, high - low) AS minmax, (x - middle) / if(iqr = 0, 1, iqr) AS robust
FROM arrived LEFT JOIN learned USING (column_name)
