-- What a lossless round trip through each format must give.
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, row_id, term_months, income, debt_ratio, purpose,
       has_phone, applied_at, full_name, note
FROM loans
