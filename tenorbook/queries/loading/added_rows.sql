-- The rows that a line-by-line import adds: the first valid line of each key not yet stored.
SELECT *, strftime(process_dt, '%Y%m%d')::INTEGER AS day_key, -1::BIGINT AS funding_id
FROM (${parsed_lines})
ANTI JOIN (${both_books}) USING (book, process_dt, account_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY book, process_dt, account_id ORDER BY file_id, line_no) = 1
