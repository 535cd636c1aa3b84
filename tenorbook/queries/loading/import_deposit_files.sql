SELECT process_dt, account_id, day_key, account_type, customer_id, customer_type, interest_rate,
       vof_cof_rate AS vof_rate, balance, open_date, maturity_date, close_date, funding_id,
       file_id, line_no
FROM (${added_rows})
WHERE book = 'dp'
