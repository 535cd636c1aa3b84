WITH snapshots AS (${both_books})
SELECT * EXCLUDE (process_dt)
FROM (${report_rows})
WHERE process_dt = DATE '2023-12-15'
ORDER BY report_line
