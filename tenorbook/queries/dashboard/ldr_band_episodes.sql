WITH days AS (
    SELECT *, row_number() OVER (ORDER BY process_dt)
              - row_number() OVER (PARTITION BY ldr_band ORDER BY process_dt) AS episode
    FROM (${dashboard_overview})
    WHERE ldr IS NOT NULL
)
SELECT min(process_dt) AS first_dt, max(process_dt) AS last_dt, ldr_band,
       count(*)::INTEGER AS report_days, min(ldr) AS min_ldr, max(ldr) AS max_ldr,
       first(process_dt ORDER BY ldr DESC, process_dt) AS peak_dt
FROM days
GROUP BY ldr_band, episode
