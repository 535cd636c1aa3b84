WITH days AS (
    SELECT process_dt,
           coalesce(sum(balance) FILTER (book = 'dp'), 0) AS deposits,
           coalesce(sum(balance) FILTER (book = 'ln'), 0) AS loans
    FROM (${both_books})
    GROUP BY process_dt
    HAVING count(DISTINCT book) = 2
)
SELECT process_dt, deposits::BIGINT AS deposit_balance, loans::BIGINT AS loan_balance,
       loans / nullif(deposits, 0) AS ldr,
       CASE WHEN deposits = 0 THEN NULL
            WHEN 100 * loans * sign(deposits) < 85 * abs(deposits) THEN 'green'
            WHEN 100 * loans * sign(deposits) > 90 * abs(deposits) THEN 'red'
            ELSE 'yellow' END AS ldr_band,
       ((85 * deposits - 100 * loans) * 0.01)::DECIMAL(22, 2) AS headroom
FROM days
