WITH months AS (
    SELECT date_trunc('month', process_dt)::DATE AS month_start, bucket_code,
           @ratio[sum(balance) | count(DISTINCT process_dt) | 2]::DECIMAL(20, 2) AS volume,
           @ratio[sum(balance * interest_rate) | sum(balance) | 6]::DECIMAL(12, 6) AS rate
    FROM (${classified_books})
    WHERE balance > 0 AND interest_rate IS NOT NULL
    GROUP BY month_start, bucket_code
)
SELECT m.*, p.volume AS previous_volume, p.rate AS previous_rate,
       round((m.volume - p.volume) * p.rate * 0.01, 2)::DECIMAL(24, 2) AS volume_effect,
       round((m.rate - p.rate) * m.volume * 0.01, 2)::DECIMAL(24, 2) AS rate_effect
FROM months m
JOIN months p ON p.bucket_code = m.bucket_code AND p.month_start + INTERVAL 1 MONTH = m.month_start
