SELECT book, process_dt, account_id, customer_id, interest_rate, vof_cof_rate, balance,
       file_id, line_no
FROM (${added_rows})
