WITH applied AS (
    SELECT *, TIMESTAMP '2024-01-15 00:00:00' AS clock
    FROM indicator_changes
    WHERE length(funding_code) <= 30 AND length(funding_name) <= 255
      AND funding_level IS NOT NULL AND sort_order IS NOT NULL
      AND (funding_parent_id IS NULL
           OR funding_parent_id IN (SELECT funding_id FROM funding_indicators))
    QUALIFY row_number() OVER (PARTITION BY funding_code ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM funding_indicators ANTI JOIN applied USING (funding_code)
UNION ALL
SELECT i.funding_id, funding_code, a.funding_name, a.funding_parent_id, a.funding_level,
       a.sort_order, i.rec_created_dt, clock
FROM funding_indicators i JOIN applied a USING (funding_code)
UNION ALL
SELECT (SELECT coalesce(max(funding_id), 0) FROM funding_indicators)
       + row_number() OVER (ORDER BY funding_code),
       funding_code, funding_name, funding_parent_id, funding_level, sort_order, clock, clock
FROM applied ANTI JOIN funding_indicators USING (funding_code)
