WITH RECURSIVE walk(start, reached, seen) AS (
    SELECT funding_id, funding_id, [funding_id] FROM funding_indicators
    UNION ALL
    SELECT start, i.funding_parent_id, list_append(seen, i.funding_parent_id)
    FROM walk JOIN funding_indicators i ON i.funding_id = reached
    WHERE i.funding_parent_id IS NOT NULL AND NOT list_contains(seen, i.funding_parent_id)
)
SELECT line.funding_id, above.funding_id AS ancestor_id, line.funding_code,
       above.funding_code AS ancestor_code, (len(seen) - 1)::INTEGER AS distance,
       NOT EXISTS (FROM funding_indicators c WHERE c.funding_parent_id = start) AS is_leaf,
       above.funding_parent_id IS NULL AS is_root
FROM walk
JOIN funding_indicators line ON line.funding_id = start
JOIN funding_indicators above ON above.funding_id = reached
