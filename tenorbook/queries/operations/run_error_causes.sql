WITH failed AS (
    SELECT *, split_part(split_part(regexp_replace(error_log, '^ERROR: ', ''), ' | DETAIL: ', 1),
                         ' | CONTEXT: ', 1) AS message
    FROM run_log
    WHERE is_successful IS NOT TRUE
)
SELECT if(error_log IS NULL, '(none)', regexp_replace(message, '[0-9]+', '#', 'g')) AS cause,
       count(*) AS failures,
       count(DISTINCT procedure_name) AS procedures,
       count(*) FILTER (contains(error_log, ' | DETAIL: ')) AS with_detail,
       min(start_time) AS first_start,
       max(start_time) AS last_start
FROM failed
GROUP BY cause
