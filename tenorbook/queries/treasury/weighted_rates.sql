WITH weighted AS (
    SELECT *, if(balance > 0 AND interest_rate IS NOT NULL, balance, NULL) AS w,
           if(balance > 0 AND vof_cof_rate IS NOT NULL, balance, NULL) AS ftp_w
    FROM (${classified_books})
)
SELECT process_dt, bucket_code,
       @ratio[sum(interest_rate) | count(interest_rate) | 6]::DECIMAL(12, 6) AS simple_rate,
       @ratio[sum(w * interest_rate) | sum(w) | 6]::DECIMAL(12, 6) AS weighted_rate,
       coalesce(sum(w), 0)::BIGINT AS weight,
       @ratio[sum(vof_cof_rate) | count(vof_cof_rate) | 6]::DECIMAL(12, 6) AS simple_ftp_rate,
       @ratio[sum(ftp_w * vof_cof_rate) | sum(ftp_w) | 6]::DECIMAL(12, 6) AS weighted_ftp_rate
FROM weighted
GROUP BY process_dt, bucket_code
