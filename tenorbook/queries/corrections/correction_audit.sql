WITH effects AS (
    SELECT correction_id,
           CASE WHEN change_kind = 'delete' THEN if(g.book IS NULL, 'not_found', 'deleted')
                WHEN g.book IS NULL THEN 'inserted'
                WHEN g IS NOT DISTINCT FROM m THEN 'unchanged'
                ELSE 'updated' END AS effect,
           coalesce(m.balance, 0) - coalesce(g.balance, 0) AS moved
    FROM (${winning_corrections}) w
    LEFT JOIN (${both_books}) g
           ON g.book = w.book AND g.process_dt = w.process_dt AND g.account_id = w.account_id
    LEFT JOIN (${merge_snapshot_corrections}) m
           ON m.book = w.book AND m.process_dt = w.process_dt AND m.account_id = w.account_id
),
received AS (
    SELECT correction_id, (received_at::DATE - process_dt)::INTEGER AS delay_days, count(*) AS copies
    FROM snapshot_corrections
    GROUP BY ALL
)
SELECT correction_id, copies,
       coalesce(effect, if(u.book IS NULL, 'refused', 'superseded')) AS outcome,
       coalesce(moved, 0) AS balance_change, delay_days
FROM received
LEFT JOIN (${usable_corrections}) u USING (correction_id)
LEFT JOIN effects USING (correction_id)
