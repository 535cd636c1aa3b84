WITH snapshots AS (${both_books}),
loaded AS (SELECT DISTINCT book, process_dt FROM snapshots),
steps AS (
    SELECT book, account_id, process_dt AS last_seen, lead(process_dt) OVER history AS next_seen,
           balance AS balance_before, lead(balance) OVER history AS balance_after
    FROM snapshots
    WINDOW history AS (PARTITION BY book, account_id ORDER BY process_dt)
)
SELECT s.book, account_id, last_seen, next_seen, count(*)::INTEGER AS missed_days,
       balance_before, balance_after
FROM steps s
JOIN loaded l ON l.book = s.book AND l.process_dt > last_seen AND l.process_dt < next_seen
GROUP BY ALL
