SELECT log_id, procedure_name, start_time, end_time,
       if(is_successful, 'OK', 'ERROR') AS result,
       date_diff('second', start_time, end_time) AS seconds
FROM run_log
