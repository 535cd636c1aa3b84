WITH rerun AS (SELECT * FROM (${corrected_summary}) WHERE process_dt = DATE '2023-12-05')
SELECT * FROM (${backfill_summary}) ANTI JOIN rerun USING (process_dt)
UNION ALL
SELECT * FROM rerun
