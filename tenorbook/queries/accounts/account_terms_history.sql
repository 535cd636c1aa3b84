WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY book, account_id ORDER BY process_dt)
           - row_number() OVER (PARTITION BY book, account_id, customer_id, account_type,
                                             customer_type, interest_rate, open_date,
                                             maturity_date, close_date
                                ORDER BY process_dt) AS version
    FROM (${both_books})
)
SELECT book, account_id, min(process_dt) AS valid_from,
       lead(min(process_dt)) OVER (PARTITION BY book, account_id ORDER BY min(process_dt)) AS valid_to,
       max(process_dt) AS last_seen, count(*) AS row_count,
       customer_id, account_type, customer_type, interest_rate, open_date, maturity_date, close_date
FROM numbered
GROUP BY book, account_id, version, customer_id, account_type, customer_type, interest_rate,
         open_date, maturity_date, close_date
