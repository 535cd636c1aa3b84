SELECT process_dt, account_id, tenor_days, bucket_code, bucket_id, segment_code
FROM (${classified_books})
WHERE book = 'dp'
