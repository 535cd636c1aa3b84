WITH snapshots AS (${both_books}),
days AS (
    SELECT book, process_dt AS day,
           lag(process_dt) OVER (PARTITION BY book ORDER BY process_dt) AS previous_dt
    FROM (SELECT DISTINCT book, process_dt FROM snapshots)
    QUALIFY previous_dt IS NOT NULL
),
earlier AS (
    SELECT days.*, account_id, coalesce(balance, 0) AS was
    FROM days JOIN snapshots s ON s.book = days.book AND process_dt = previous_dt
),
later AS (
    SELECT days.*, account_id, coalesce(balance, 0) AS became
    FROM days JOIN snapshots s ON s.book = days.book AND process_dt = day
)
SELECT book, day AS process_dt, previous_dt,
       sum(was)::BIGINT AS opening,
       count(*) FILTER (was IS NULL) AS entered_accounts,
       sum(if(was IS NULL, became, 0))::BIGINT AS entered,
       count(*) FILTER (became IS NULL) AS exited_accounts,
       sum(if(became IS NULL, was, 0))::BIGINT AS exited,
       sum(if(became > was, became - was, 0))::BIGINT AS increases,
       sum(if(became < was, was - became, 0))::BIGINT AS decreases,
       sum(became)::BIGINT AS closing
FROM earlier FULL JOIN later USING (book, day, previous_dt, account_id)
GROUP BY ALL
