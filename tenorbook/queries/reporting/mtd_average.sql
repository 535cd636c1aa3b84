WITH totals AS (
    SELECT process_dt, funding_code, sum(balance)::BIGINT AS balance
    FROM (SELECT *, unnest([bucket_code, segment_code, upper(book) || '01']) AS funding_code
          FROM (${classified_books}))
    GROUP BY ALL
)
SELECT t.process_dt, t.funding_code, t.balance,
       @ratio[sum(e.balance) | count(e.balance) | 2]::DECIMAL(20, 2) AS avg_balance_mtd
FROM totals t
JOIN totals e ON e.funding_code = t.funding_code
             AND last_day(e.process_dt) = last_day(t.process_dt)
             AND e.process_dt <= t.process_dt
GROUP BY t.process_dt, t.funding_code, t.balance
