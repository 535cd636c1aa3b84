-- Each account's earliest row, classified.
SELECT * FROM (${classified_books})
QUALIFY row_number() OVER (PARTITION BY book, account_id ORDER BY process_dt) = 1
