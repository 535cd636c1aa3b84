WITH loans AS (
    SELECT *, row_number() OVER history AS turn,
           lead(if(close_date IS NULL, 'cured', 'closed'), 1, 'open') OVER history AS afterwards
    FROM loan_snapshots
    WINDOW history AS (PARTITION BY account_id ORDER BY process_dt)
),
overdue AS (
    SELECT *, turn - row_number() OVER (PARTITION BY account_id ORDER BY turn) AS spell
    FROM loans
    WHERE day_past_due > 0
)
SELECT account_id, min(process_dt) AS first_dt, max(process_dt) AS last_dt,
       count(*) AS overdue_rows, max(day_past_due) AS max_days_past_due,
       max(balance) AS max_balance, arg_max(afterwards, turn) AS outcome
FROM overdue
GROUP BY account_id, spell
