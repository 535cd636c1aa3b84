SELECT funding_id, funding_code, funding_name, funding_parent_id, funding_level, sort_order
FROM funding_indicators
UNION ALL
SELECT -1, 'UNKNOWN', 'Unclassified', NULL, -1, -1
WHERE -1 NOT IN (SELECT funding_id FROM funding_indicators)
