WITH runs AS (
    SELECT *, start_time::DATE AS run_day,
           start_time = max(start_time) OVER (PARTITION BY procedure_name, start_time::DATE) AS latest
    FROM run_log
)
SELECT procedure_name, run_day, count(*) AS runs,
       count(*) FILTER (is_successful IS NOT TRUE) AS failures,
       max(start_time) AS latest_start,
       if(bool_and(is_successful IS TRUE) FILTER (latest), 'OK', 'FAILED') AS status
FROM runs
GROUP BY procedure_name, run_day
