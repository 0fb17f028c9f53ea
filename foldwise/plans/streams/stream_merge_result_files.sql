-- The records of each result file's latest version.
WITH latest AS (
    SELECT file_path, max(written_at) AS written_at, arg_max(body, written_at) AS body
    FROM result_files GROUP BY file_path
),
split AS (
    SELECT *, list_filter([regexp_replace(line, '\r$', '') FOR line IN string_split(body, chr(10))],
                          lambda line: line <> '') AS lines
    FROM latest
)
SELECT file_path, generate_subscripts(lines[2:], 1)::INT AS iteration, written_at, lines[1] AS header,
       unnest(lines[2:]) AS record
FROM split
