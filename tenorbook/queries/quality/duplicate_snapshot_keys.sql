SELECT book, process_dt, account_id,
       count(*) AS copies,
       bool_or(file_id IS NULL) AS is_stored,
       count(DISTINCT (account_type, customer_id, customer_type, interest_rate, vof_cof_rate,
                       balance, day_past_due, open_date, maturity_date, close_date)) AS versions
FROM (FROM (${parsed_lines}) WHERE reason IS NULL UNION ALL BY NAME FROM (${both_books}))
GROUP BY book, process_dt, account_id
HAVING copies > 1
