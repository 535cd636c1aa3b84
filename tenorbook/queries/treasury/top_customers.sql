WITH holdings AS (
    SELECT book, process_dt, customer_id, count(*) AS accounts, sum(balance)::BIGINT AS held
    FROM (${both_books})
    GROUP BY ALL
    HAVING held > 0
)
SELECT book, process_dt, customer_id,
       rank() OVER (PARTITION BY book, process_dt ORDER BY held DESC)::INTEGER AS size_rank,
       accounts, held AS balance,
       held / sum(held) OVER (PARTITION BY book, process_dt) AS book_share
FROM holdings
QUALIFY size_rank <= 20
