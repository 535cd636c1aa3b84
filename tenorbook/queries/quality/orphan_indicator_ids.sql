WITH links(source_table, missing_id) AS (
    SELECT 'deposit_snapshots', funding_id FROM deposit_snapshots
    UNION ALL SELECT 'loan_snapshots', funding_id FROM loan_snapshots
    UNION ALL SELECT 'snapshot_corrections', funding_id FROM snapshot_corrections
    UNION ALL SELECT 'funding_indicators', funding_parent_id FROM funding_indicators
    UNION ALL SELECT 'indicator_changes', funding_parent_id FROM indicator_changes
)
SELECT source_table, missing_id, count(*) AS row_count
FROM links
WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT funding_id FROM funding_indicators)
GROUP BY ALL
