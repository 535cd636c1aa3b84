SELECT process_dt, book,
       coalesce(c.bucket_code, 'ALL') AS bucket_code,
       coalesce(c.segment_code, 'ALL') AS segment_code,
       count(*) AS acct_cnt,
       count(DISTINCT customer_id) AS customers,
       sum(balance)::BIGINT AS balance,
       @ratio[sum(interest_rate) | count(interest_rate) | 6]::DECIMAL(12, 6) AS interest_rate
FROM (${classified_books}) c
GROUP BY process_dt, book, CUBE (c.bucket_code, c.segment_code)
