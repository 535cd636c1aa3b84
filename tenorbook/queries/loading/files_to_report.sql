WITH added AS (${added_rows}),
snapshots AS (FROM (${both_books}) UNION ALL BY NAME FROM added)
SELECT * FROM (${report_rows})
WHERE process_dt IN (SELECT process_dt FROM added)
