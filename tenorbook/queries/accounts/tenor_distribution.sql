WITH tenors AS (
    SELECT book, tenor_days, count(*) AS accounts, coalesce(sum(balance), 0)::BIGINT AS balance
    FROM (${first_rows})
    WHERE tenor_days IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(accounts) OVER (PARTITION BY book ORDER BY tenor_days))::BIGINT AS cumulative_accounts,
       cumulative_accounts / sum(accounts) OVER (PARTITION BY book) AS cumulative_share
FROM tenors
