-- The correction that applies to each key.
SELECT * FROM (${usable_corrections})
QUALIFY row_number() OVER (PARTITION BY book, process_dt, account_id
                           ORDER BY received_at DESC, correction_id DESC) = 1
