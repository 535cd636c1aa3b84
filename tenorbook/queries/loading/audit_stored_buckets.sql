WITH reach AS (
    SELECT last_day(process_dt) AS month_end, max(process_dt) AS run_through
    FROM (SELECT process_dt FROM (${serve_run_requests}) WHERE is_successful
          UNION ALL
          SELECT process_dt FROM (${files_to_report}))
    GROUP BY month_end
),
after_runs AS (
    WITH snapshots AS (FROM (${both_books}) UNION ALL BY NAME FROM (${added_rows}))
    SELECT * REPLACE (if(funding_id = -1 AND process_dt <= run_through, bucket_id, funding_id)
                      AS funding_id)
    FROM (${classified_rows}) LEFT JOIN reach ON month_end = last_day(process_dt)
),
winners AS (${winning_corrections}),
merged AS (
    FROM after_runs ANTI JOIN winners USING (book, process_dt, account_id)
    UNION ALL BY NAME
    SELECT w.* REPLACE (coalesce(w.funding_id, a.funding_id, -1) AS funding_id)
    FROM winners w LEFT JOIN after_runs a USING (book, process_dt, account_id)
    WHERE change_kind = 'upsert'
),
by_rule AS (
    WITH snapshots AS (
        SELECT book, process_dt, account_type, customer_type, balance, day_past_due, open_date,
               maturity_date, -1 AS funding_id, merged.funding_id AS stored_id
        FROM merged
    )
    FROM (${classified_rows})
)
SELECT book, process_dt, stored_id AS funding_id, bucket_code AS rule_code,
       count(*) AS row_count, sum(balance)::BIGINT AS balance,
       CASE WHEN stored_id = -1 THEN 'unassigned'
            WHEN min(i.funding_code) = bucket_code THEN 'agrees'
            ELSE 'differs' END AS state
FROM by_rule LEFT JOIN funding_indicators i ON i.funding_id = stored_id
GROUP BY book, process_dt, stored_id, bucket_code
