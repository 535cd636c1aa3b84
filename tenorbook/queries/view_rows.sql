-- The report view of `snapshots`.
SELECT process_dt, funding_id, funding_code,
       repeat(' ', 3 * funding_level) || i.funding_name AS funding_name,
       funding_level, sort_order, avg_balance_mtd, balance, acct_cnt,
       s.interest_rate::DECIMAL(8, 2) AS interest_rate,
       s.vof_cof_rate::DECIMAL(8, 2) AS vof_cof_rate,
       (s.vof_cof_rate::DECIMAL(8, 2) - s.interest_rate::DECIMAL(8, 2))::DECIMAL(8, 2) AS margin,
       if(trim(funding_code, ' ') ILIKE 'DP%', 'dp', 'ln') AS book,
       (funding_level = 2 AND funding_code LIKE '__01%')::INTEGER AS is_tenor_leaf
FROM (${summary_rows}) s
JOIN funding_indicators i USING (funding_id)
