WITH snapshots AS (
    SELECT *, process_dt = DATE '2023-12-15' AS is_control,
           row_number() OVER (PARTITION BY book, process_dt, account_id) AS copy
    FROM (${both_books})
)
SELECT book,
       count(copy) AS row_count,
       count(DISTINCT process_dt)::INTEGER AS day_count,
       min(process_dt) AS first_date,
       max(process_dt) AS last_date,
       (last_date - first_date + 1 - day_count)::INTEGER AS missing_days,
       count(*) FILTER (copy = 2) AS repeated_keys,
       row_count - count(process_dt) AS null_process_dt,
       row_count - count(account_id) AS null_account_id,
       row_count - count(interest_rate) AS null_interest_rate,
       row_count - count(vof_cof_rate) AS null_ftp_rate,
       row_count - count(balance) AS null_balance,
       row_count - count(maturity_date) AS null_maturity_date,
       count(*) FILTER (is_control) AS control_rows,
       (sum(balance) FILTER (is_control))::BIGINT AS control_balance,
       @ratio[sum(interest_rate) FILTER (is_control) | count(interest_rate) FILTER (is_control) | 2]
           ::DECIMAL(8, 2) AS control_rate
FROM (VALUES ('dp'), ('ln')) books(book)
LEFT JOIN snapshots USING (book)
GROUP BY book
