WITH runs AS (
    SELECT *, is_successful IS NOT TRUE AS failed,
           row_number() OVER in_order AS turn,
           lead(start_time) OVER in_order AS next_start
    FROM run_log
    WINDOW in_order AS (PARTITION BY procedure_name ORDER BY start_time, log_id)
),
failures AS (
    SELECT *, turn - row_number() OVER (PARTITION BY procedure_name ORDER BY turn) AS streak
    FROM runs
    WHERE failed
)
SELECT first(log_id ORDER BY turn) AS first_log_id, procedure_name,
       min(start_time) AS started_at, count(*) AS failed_runs,
       last(next_start ORDER BY turn) AS recovered_at,
       date_diff('second', started_at, recovered_at) AS outage_seconds
FROM failures
GROUP BY procedure_name, streak
