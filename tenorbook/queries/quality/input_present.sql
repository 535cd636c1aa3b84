SELECT process_dt, deposit_rows > 0 AS has_deposits, loan_rows > 0 AS has_loans
FROM (${run_readiness})
WHERE year(process_dt) = 2023
