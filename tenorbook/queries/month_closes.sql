-- Each book's last date in every month, with the close before it.
SELECT book, close_dt, lag(close_dt) OVER (PARTITION BY book ORDER BY close_dt) AS previous_dt
FROM (SELECT book, max(process_dt) AS close_dt
      FROM (${both_books})
      GROUP BY book, last_day(process_dt))
