WITH timed AS (
    SELECT *, if(is_successful AND end_time >= start_time,
                 epoch_us(end_time) - epoch_us(start_time), NULL) AS micros
    FROM run_log
),
months AS (
    SELECT procedure_name, date_trunc('month', start_time)::DATE AS month_start,
           count(*) AS runs,
           count(*) FILTER (is_successful IS NOT TRUE) AS failures,
           failures / runs AS failure_rate,
           count(micros) AS timed_runs,
           count(*) FILTER (micros >= 1000000) AS over_target,
           list(micros ORDER BY micros NULLS LAST) AS rising
    FROM timed
    GROUP BY procedure_name, month_start
)
SELECT * EXCLUDE (rising),
       rising[(timed_runs + 1) // 2] AS median_micros,
       rising[(95 * timed_runs + 99) // 100] AS p95_micros,
       rising[timed_runs] AS max_micros
FROM months
