-- The buckets, segments and book totals that have accounts on the report date.
WITH priced AS (
    SELECT process_dt, funding_code, count(*) AS acct_cnt,
           @ratio[sum(interest_rate) | count(interest_rate) | 6]::DECIMAL(12, 6) AS rate,
           @ratio[sum(vof_cof_rate) | count(vof_cof_rate) | 6]::DECIMAL(12, 6) AS ftp
    FROM (SELECT *, unnest([bucket_code, segment_code, upper(book) || '01']) AS funding_code
          FROM (${classified_books}))
    WHERE process_dt = DATE '2023-12-15'
    GROUP BY process_dt, funding_code
),
ids AS (SELECT funding_code, min(funding_id) AS funding_id FROM funding_indicators GROUP BY ALL)
SELECT process_dt, funding_code, funding_id, balance, avg_balance_mtd, acct_cnt,
       rate AS interest_rate, ftp AS vof_cof_rate, (ftp - rate)::DECIMAL(12, 6) AS margin
FROM priced
JOIN (${mtd_average}) USING (process_dt, funding_code)
LEFT JOIN ids USING (funding_code)
