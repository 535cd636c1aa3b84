SELECT account_id, process_dt, customer_id,
       lag(stage, 1, 0) OVER (PARTITION BY account_id ORDER BY process_dt) AS previous_stage,
       stage, day_past_due, balance
FROM (${staged_loans})
QUALIFY stage > previous_stage
