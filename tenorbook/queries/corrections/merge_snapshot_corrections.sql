WITH given AS (${both_books}), winners AS (${winning_corrections})
SELECT * FROM given ANTI JOIN winners USING (book, process_dt, account_id)
UNION ALL
SELECT book, process_dt, account_id, w.account_type, w.customer_id, w.customer_type,
       w.interest_rate, w.vof_cof_rate, w.balance,
       if(book = 'ln', coalesce(w.day_past_due, 0), NULL),
       w.open_date, w.maturity_date, w.close_date, coalesce(w.funding_id, g.funding_id, -1)
FROM winners w LEFT JOIN given g USING (book, process_dt, account_id)
WHERE change_kind = 'upsert'
