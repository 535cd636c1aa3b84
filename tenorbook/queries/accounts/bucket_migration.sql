WITH classified AS (${classified_books}),
closes AS (SELECT * FROM (${month_closes}) WHERE previous_dt IS NOT NULL),
earlier AS (
    SELECT c.book, close_dt, account_id, bucket_code AS was_in, balance AS was
    FROM closes c JOIN classified s ON s.book = c.book AND process_dt = previous_dt
),
later AS (
    SELECT c.book, close_dt, account_id, bucket_code AS now_in, balance AS became
    FROM closes c JOIN classified s ON s.book = c.book AND process_dt = close_dt
)
SELECT book, close_dt, coalesce(was_in, 'NONE') AS from_code, coalesce(now_in, 'NONE') AS to_code,
       count(*) AS accounts,
       coalesce(sum(was), 0)::BIGINT AS from_balance,
       coalesce(sum(became), 0)::BIGINT AS to_balance
FROM earlier FULL JOIN later USING (book, close_dt, account_id)
GROUP BY ALL
