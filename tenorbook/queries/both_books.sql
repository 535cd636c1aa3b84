-- Both snapshot tables in one shape.
SELECT 'dp' AS book, process_dt, account_id, account_type, customer_id, customer_type,
       interest_rate, vof_rate AS vof_cof_rate, balance, NULL::INTEGER AS day_past_due,
       open_date, maturity_date, close_date, funding_id
FROM deposit_snapshots
UNION ALL
SELECT 'ln', process_dt, account_id, account_type, customer_id, customer_type,
       interest_rate, cof_rate, balance, day_past_due,
       open_date, maturity_date, close_date, funding_id
FROM loan_snapshots
