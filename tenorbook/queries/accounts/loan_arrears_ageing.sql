WITH bands AS (
    SELECT process_dt, if(customer_type = 'Business', 'business', 'individual') AS segment, band,
           count(*) AS accounts, count(DISTINCT customer_id) AS customers,
           coalesce(sum(balance), 0)::BIGINT AS balance
    FROM (${staged_loans})
    GROUP BY ALL
)
SELECT *, balance / nullif(sum(balance) OVER (PARTITION BY process_dt, segment), 0) AS balance_share
FROM bands
