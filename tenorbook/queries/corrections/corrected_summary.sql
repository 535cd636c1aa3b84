-- The summary of the corrected snapshots.
WITH snapshots AS (${merge_snapshot_corrections})
SELECT * FROM (${summary_rows})
