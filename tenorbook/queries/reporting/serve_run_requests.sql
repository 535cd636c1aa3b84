WITH calls AS (
    SELECT request_id,
           coalesce(run_date, requested_at::DATE - 1) AS process_dt,
           row_number() OVER (ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM run_requests)
),
written AS (
    SELECT process_dt, count(*) AS lines,
           max(balance) FILTER (funding_code = 'DP01') AS deposit_balance,
           max(balance) FILTER (funding_code = 'LN01') AS loan_balance
    FROM (${publish_report_view})
    GROUP BY process_dt
)
SELECT request_id, process_dt,
       coalesce(r.status, 'no_input') AS status,
       r.status IS NOT DISTINCT FROM 'ok' AS is_successful,
       coalesce(lines, 0) AS rows_written,
       if(turn > min(turn) OVER (PARTITION BY process_dt), coalesce(lines, 0), 0) AS rows_replaced,
       deposit_balance, loan_balance,
       turn + (SELECT coalesce(max(log_id), 0) FROM run_log) AS log_id,
       'ERROR: '
       || CASE coalesce(r.status, 'no_input')
              WHEN 'no_input' THEN 'no input rows for '
              WHEN 'one_book' THEN 'only one book has rows for '
              WHEN 'unclassified' THEN 'the dimension lacks a line needed for '
              WHEN 'null_measure' THEN 'a line has only null balances or rates on '
          END
       || process_dt
       || ' | DETAIL: ' || coalesce(deposit_rows, 0) || ' deposit rows, '
       || coalesce(loan_rows, 0) || ' loan rows'
       || ' | CONTEXT: guard ' || coalesce(r.status, 'no_input') AS error_log
FROM calls
LEFT JOIN (${run_readiness}) r USING (process_dt)
LEFT JOIN written USING (process_dt)
