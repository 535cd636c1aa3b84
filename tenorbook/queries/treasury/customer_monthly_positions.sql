WITH books AS (
    SELECT customer_id, date_trunc('month', process_dt)::DATE AS month_start, book,
           @ratio[sum(balance) | count(DISTINCT process_dt) FILTER (balance IS NOT NULL) | 2]
               AS average,
           count(DISTINCT account_id) AS accounts,
           max(day_past_due) AS worst
    FROM (${both_books})
    GROUP BY customer_id, month_start, book
)
SELECT customer_id, month_start,
       coalesce(max(average) FILTER (book = 'dp'), 0)::DECIMAL(20, 2) AS avg_deposits,
       coalesce(max(average) FILTER (book = 'ln'), 0)::DECIMAL(20, 2) AS avg_loans,
       (avg_deposits - avg_loans)::DECIMAL(21, 2) AS net_funding,
       coalesce(max(accounts) FILTER (book = 'dp'), 0) AS deposit_accounts,
       coalesce(max(accounts) FILTER (book = 'ln'), 0) AS loan_accounts,
       max(worst) AS max_days_past_due
FROM books
GROUP BY customer_id, month_start
