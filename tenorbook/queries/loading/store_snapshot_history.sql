SELECT book, date_trunc('month', process_dt)::DATE AS month_start,
       count(*) AS row_count,
       count(DISTINCT process_dt)::INTEGER AS day_count,
       strftime(min(process_dt), '%Y%m%d')::INTEGER AS first_day_key,
       strftime(max(process_dt), '%Y%m%d')::INTEGER AS last_day_key,
       sum(balance)::DECIMAL(38, 0) AS balance_sum
FROM (${both_books})
GROUP BY book, month_start
