WITH accruing AS (
    SELECT *, if(interest_rate IS NULL OR vof_cof_rate IS NULL, NULL, balance) AS priced
    FROM (${classified_books})
)
SELECT date_trunc('month', process_dt)::DATE AS month_start, bucket_code, segment_code,
       count(priced) AS priced_rows,
       count(*) - count(priced) AS unpriced_rows,
       @ratio[coalesce(sum(priced * interest_rate), 0) | 36500 | 2]::DECIMAL(24, 2)
           AS customer_interest,
       @ratio[coalesce(sum(priced * vof_cof_rate), 0) | 36500 | 2]::DECIMAL(24, 2) AS ftp_interest,
       (ftp_interest - customer_interest)::DECIMAL(24, 2) AS ftp_margin
FROM accruing
GROUP BY month_start, bucket_code, segment_code
