WITH snapshots AS (${both_books})
SELECT * FROM (${view_rows})
