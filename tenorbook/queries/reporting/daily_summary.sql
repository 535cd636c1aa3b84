SELECT * FROM (${backfill_summary}) WHERE process_dt = DATE '2023-12-15'
