-- Money, rates, titles and ticket codes read out of text.
WITH pieces AS (
    SELECT row_id, trim(regexp_replace(deposit_text, '[$€£¥,]', '', 'g'), ' ') AS money,
           regexp_replace(replace(rate_text, ',', '.'), '[^0-9eE.+-]', '', 'g') AS percent,
           string_split(string_split(full_name, ', ')[2], '.')[1] AS title,
           trim(ticket, ' ') AS code, regexp_extract(code, '[0-9]*$') AS digits,
           regexp_replace(code, '[ ,.]*[0-9]+$', '') AS stem,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS decimal_number
    FROM loans
)
SELECT row_id,
       CASE WHEN regexp_full_match(money, decimal_number) AND isfinite(try_cast(money AS DOUBLE))
            THEN try_cast(money AS DOUBLE) END AS deposit,
       CASE WHEN regexp_full_match(percent, decimal_number) AND isfinite(try_cast(percent AS DOUBLE))
            THEN try_cast(percent AS DOUBLE) END AS rate,
       title,
       CASE WHEN title IN ('Ms', 'Miss', 'Mlle') THEN 1 WHEN title IN ('Mrs', 'Mme') THEN 2
            WHEN title = 'Mr' THEN 3 WHEN title = 'Master' THEN 4 WHEN title IS NOT NULL THEN 0 END AS title_group,
       CASE WHEN digits = '' THEN code WHEN stem = '' THEN 'Unknown'
            ELSE regexp_replace(stem, '[/. ]', '', 'g') END AS ticket_prefix,
       try_cast(digits AS BIGINT) AS ticket_number
FROM pieces
