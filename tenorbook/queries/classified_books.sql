-- Both snapshot tables with their buckets and segments.
WITH snapshots AS (${both_books})
SELECT * FROM (${classified_rows})
