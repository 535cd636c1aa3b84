WITH lines AS (
    FROM indicator_drafts
    UNION ALL
    SELECT draft_id, -1, -1, 'UNKNOWN', 'Unclassified', NULL, -1, -1, localtimestamp, localtimestamp
    FROM indicator_drafts
    GROUP BY draft_id
    HAVING count(*) FILTER (funding_id = -1) = 0
),
judged AS (
    SELECT draft_id,
           CASE WHEN funding_id IS NULL OR funding_code IS NULL OR funding_name IS NULL
                  OR funding_level IS NULL OR sort_order IS NULL
                  OR rec_created_dt IS NULL OR rec_updated_dt IS NULL THEN 1
                WHEN length(funding_code) > 30 OR length(funding_name) > 255 THEN 2
                WHEN EXISTS (FROM lines o
                             WHERE o.draft_id = l.draft_id AND o.line_no <> l.line_no
                               AND (o.funding_id = l.funding_id OR o.funding_code = l.funding_code))
                     THEN 3
                WHEN funding_parent_id IS NOT NULL
                 AND NOT EXISTS (FROM lines o
                                 WHERE o.draft_id = l.draft_id
                                   AND o.funding_id = l.funding_parent_id) THEN 4
           END AS first_rule
    FROM lines l
),
orphaned AS (
    SELECT draft_id, count(*) AS ids, sum(held) AS held
    FROM (SELECT DISTINCT draft_id FROM lines) d,
         (SELECT funding_id, count(*) AS held FROM (${both_books}) GROUP BY funding_id) u
    WHERE NOT EXISTS (FROM lines l WHERE l.draft_id = d.draft_id AND l.funding_id = u.funding_id)
    GROUP BY draft_id
),
verdicts AS (
    SELECT draft_id, count(*) AS size,
           coalesce(['not_null', 'max_length', 'unique', 'foreign_key'][min(first_rule)],
                    if(min(ids) > 0, 'in_use', 'installed')) AS verdict,
           count(first_rule) AS faulty_lines,
           coalesce(min(ids), 0) AS missing_ids,
           coalesce(min(held), 0)::BIGINT AS orphaned_rows
    FROM judged LEFT JOIN orphaned USING (draft_id)
    GROUP BY draft_id
)
SELECT v.* EXCLUDE (size), i.draft_id AS stored_draft_id,
       coalesce(i.size, (SELECT count(*) FROM (${setup_reporting_tables}))) AS stored_lines
FROM verdicts v
ASOF LEFT JOIN (FROM verdicts WHERE verdict = 'installed') i ON v.draft_id >= i.draft_id
