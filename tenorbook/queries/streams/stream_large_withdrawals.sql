WITH observed AS (
    SELECT customer_id, process_dt, sum(balance)::BIGINT AS balance
    FROM deposit_snapshots
    WHERE balance IS NOT NULL
    GROUP BY ALL
)
SELECT o.customer_id, o.process_dt, p.process_dt AS previous_dt, p.balance AS previous_balance,
       o.balance, p.balance - o.balance AS outflow
FROM observed o
ASOF JOIN observed p ON p.customer_id = o.customer_id AND p.process_dt < o.process_dt
WHERE outflow >= 50000000 AND 4 * outflow::HUGEINT >= p.balance
