-- The first format under which every value of a text column is written back unchanged.
WITH texts AS (SELECT column_name FROM (DESCRIBE loans) WHERE column_type = 'VARCHAR'),
cells AS (
    SELECT * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM loans) ON COLUMNS(*) INTO NAME column_name VALUE x)
    WHERE x NOT IN ('null', 'Null', 'NULL', 'nan', 'Nan', 'NaN', 'NAN', 'na', 'Na', 'NA')
)
SELECT column_name, count(x) AS n_values,
       CASE WHEN n_values = 0 THEN NULL
            WHEN count_if(strftime(try_strptime(x, '%Y-%m-%d'), '%Y-%m-%d') = x) = n_values
                THEN 'yyyy-MM-dd'
            WHEN count_if(strftime(try_strptime(x, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = x) = n_values
                THEN 'yyyy-MM-dd HH:mm:ss'
            WHEN count_if(strftime(try_strptime(x, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = x) = n_values
                THEN 'yyyy-MM-dd''T''HH:mm:ss'
            WHEN count_if(strftime(try_strptime(x, '%d.%m.%Y'), '%d.%m.%Y') = x) = n_values
                THEN 'dd.MM.yyyy'
            WHEN count_if(strftime(try_strptime(x, '%d/%m/%Y'), '%d/%m/%Y') = x) = n_values
                THEN 'dd/MM/yyyy'
            WHEN count_if(strftime(try_strptime(x, '%m/%d/%Y'), '%m/%d/%Y') = x) = n_values
                THEN 'MM/dd/yyyy'
       END AS date_format
FROM texts LEFT JOIN cells USING (column_name) GROUP BY column_name
