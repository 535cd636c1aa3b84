-- The printed report of every date of `snapshots`.
SELECT process_dt, v.funding_code,
       row_number() OVER (PARTITION BY process_dt ORDER BY v.sort_order, funding_id)::INTEGER
           AS report_line,
       i.funding_name,
       round(avg_balance_mtd)::DECIMAL(20, 0) AS avg_balance,
       balance, interest_rate, vof_cof_rate, margin,
       if(acct_cnt = 0, NULL, process_dt) AS data_date
FROM (${view_rows}) v
JOIN funding_indicators i USING (funding_id)
