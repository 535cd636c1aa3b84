SELECT max(start_time) AS latest_start,
       if(bool_and(is_successful IS TRUE), 'OK', 'FAILED') AS status,
       if(status = 'OK', '#0F6E56', '#D03B3B') AS colour,
       date_diff('second', max(start_time), max(end_time)) AS latest_seconds,
       (SELECT count(*) FROM run_log) AS run_count,
       (SELECT count(*) FROM run_log WHERE is_successful IS NOT TRUE) AS failure_count
FROM run_log
WHERE start_time = (SELECT max(start_time) FROM run_log)
