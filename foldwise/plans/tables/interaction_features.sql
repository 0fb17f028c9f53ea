-- Interactions of every pair of six loan features.
WITH numbers AS (
    SELECT row_id, column_name,
           CASE WHEN isfinite(raw)
                THEN raw END AS x
    FROM (SELECT *,
                 unnest(['age', 'income', 'amount', 'debt_ratio', 'on_time_pct', 'balance']) AS column_name,
                 unnest([age, income, amount, debt_ratio, on_time_pct, balance]::DOUBLE[]) AS raw
          FROM loans)
),
placed AS (
    SELECT *, list_position(['age', 'income', 'amount', 'debt_ratio', 'on_time_pct', 'balance'], column_name) AS place
    FROM numbers
)
SELECT a.row_id, a.column_name AS column_a, b.column_name AS column_b,
       a.x * b.x AS product, a.x + b.x AS total, a.x - b.x AS difference,
       a.x / if(b.x = 0, 1e-6, b.x) AS ratio_ab, b.x / if(a.x = 0, 1e-6, a.x) AS ratio_ba,
       ln(1 + abs(a.x)) AS log_a, a.x * a.x AS square_a, ln(1 + abs(b.x)) AS log_b, b.x * b.x AS square_b
FROM placed a JOIN placed b ON a.row_id = b.row_id AND a.place < b.place
