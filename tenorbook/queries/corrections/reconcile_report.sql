WITH sides AS (
    SELECT 'expected' AS side, * FROM (${publish_report_view})
    UNION ALL
    SELECT 'actual', * FROM (WITH snapshots AS (${merge_snapshot_corrections}) FROM (${view_rows}))
),
figures AS (
    SELECT side, process_dt, funding_code,
           unnest(['balance', 'avg_balance_mtd', 'acct_cnt', 'interest_rate', 'vof_cof_rate',
                   'margin']) AS measure,
           unnest([balance, avg_balance_mtd, acct_cnt, interest_rate, vof_cof_rate, margin]
                  ::DECIMAL(22, 2)[]) AS figure
    FROM sides
)
SELECT process_dt, funding_code, measure,
       max(figure) FILTER (side = 'expected') AS expected,
       max(figure) FILTER (side = 'actual') AS actual,
       (actual - expected)::DECIMAL(22, 2) AS difference,
       coalesce(actual = expected, false) AS matches
FROM figures
GROUP BY process_dt, funding_code, measure
