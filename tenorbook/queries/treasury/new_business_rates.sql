WITH accounts AS (
    SELECT * FROM (${first_rows}) QUALIFY open_date >= min(process_dt) OVER (PARTITION BY book)
)
SELECT date_trunc('month', open_date)::DATE AS month_start, bucket_code,
       count(*) AS accounts,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(balance), 0)::BIGINT AS amount,
       @ratio[sum(interest_rate) | count(interest_rate) | 6]::DECIMAL(12, 6) AS mean_rate,
       min(interest_rate) AS min_rate,
       max(interest_rate) AS max_rate
FROM accounts
GROUP BY month_start, bucket_code
