WITH cores AS (
    SELECT process_dt, greatest(balance, 0) AS held,
           greatest(min(balance) OVER (PARTITION BY account_id ORDER BY process_dt
                                       RANGE INTERVAL 89 DAYS PRECEDING), 0) AS core
    FROM deposit_snapshots
    WHERE maturity_date IS NULL AND balance IS NOT NULL
)
SELECT process_dt, count(*) AS accounts, sum(held)::BIGINT AS balance,
       sum(core)::BIGINT AS core_balance, sum(core) / nullif(sum(held), 0) AS core_share
FROM cores
GROUP BY process_dt
