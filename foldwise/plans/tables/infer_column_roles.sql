-- The role of every loan column, from its type and its distinct values.
WITH kinds AS (
    SELECT column_name, column_type AS kind FROM (DESCRIBE loans)
    WHERE column_name NOT IN ('row_id', 'defaulted', 'profit')
),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM loans) ON COLUMNS(*) INTO NAME column_name VALUE raw),
present AS (
    SELECT column_name, if(kind = 'DOUBLE' AND raw = '-0.0', '0.0', raw) AS x
    FROM cells JOIN kinds USING (column_name)
    WHERE raw NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
      AND (kind <> 'DOUBLE' OR isfinite(try_cast(raw AS DOUBLE)))
),
facts AS (
    SELECT column_name, kind, (SELECT count(*) FROM loans) AS n, count(x) AS n_present,
           count(DISTINCT x) AS n_distinct,
           bool_and(regexp_full_match(x, '\d{4}-\d\d-\d\d') AND try_cast(x AS DATE) IS NOT NULL) AS all_dates,
           coalesce(bool_and(try_cast(x AS DOUBLE) % 1 = 0), true) AS all_whole
    FROM kinds LEFT JOIN present USING (column_name) GROUP BY column_name, kind
)
SELECT column_name, n - n_present AS n_missing, n_distinct,
       CASE WHEN n_distinct <= 1 THEN 'drop_constant'
            WHEN 2 * n_missing > n THEN 'drop_sparse'
            WHEN kind LIKE 'TIMESTAMP%' OR (kind = 'VARCHAR' AND all_dates) THEN 'date'
            WHEN kind = 'VARCHAR' AND n_distinct > 0.95 * n THEN 'drop_identifier'
            WHEN n_distinct = 2 THEN 'binary'
            WHEN kind IN ('INTEGER', 'BIGINT') AND n_distinct <= n / 10 THEN 'ordinal'
            WHEN kind IN ('DOUBLE', 'VARCHAR') AND n_distinct <= least(1000, n / 10) THEN 'nominal'
            WHEN kind = 'VARCHAR' THEN 'drop_text'
            ELSE 'numeric' END AS role,
       CASE WHEN kind IN ('INTEGER', 'BIGINT', 'DOUBLE')
            THEN all_whole AND (n_distinct <= 20 OR (n_distinct < n / 20 AND n_distinct <= 500))
            END AS looks_categorical
FROM facts
