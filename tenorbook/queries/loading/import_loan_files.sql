SELECT process_dt, account_id, day_key, account_type, customer_id, customer_type, interest_rate,
       vof_cof_rate AS cof_rate, balance, day_past_due, open_date, maturity_date, close_date,
       funding_id, file_id, line_no
FROM (${added_rows})
WHERE book = 'ln'
