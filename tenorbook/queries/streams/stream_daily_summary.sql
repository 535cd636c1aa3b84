SELECT * FROM (${backfill_summary})
