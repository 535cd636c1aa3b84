-- The summary of `snapshots`, for the dates that pass the guards.
WITH members AS (
    SELECT *, unnest([bucket_code, segment_code, upper(book), upper(book) || '01',
                      upper(book) || '02']) AS code
    FROM (${classified_rows})
),
lines AS (
    SELECT process_dt AS day, code, sum(balance) AS held, count(*) AS accounts,
           @ratio[sum(interest_rate) | count(interest_rate) | 6] AS rate,
           @ratio[sum(vof_cof_rate) | count(vof_cof_rate) | 6] AS ftp
    FROM members
    GROUP BY process_dt, code
),
averages AS (
    SELECT l.day, l.code, @ratio[sum(e.held) | count(e.held) | 2] AS average
    FROM lines l
    JOIN lines e ON e.code = l.code AND last_day(e.day) = last_day(l.day) AND e.day <= l.day
    GROUP BY l.day, l.code
)
SELECT process_dt, funding_id,
       strftime(process_dt, '%Y%m%d')::INTEGER AS day_key,
       coalesce(held, 0)::BIGINT AS balance,
       coalesce(average, 0)::DECIMAL(20, 2) AS avg_balance_mtd,
       coalesce(accounts, 0) AS acct_cnt,
       coalesce(rate, 0)::DECIMAL(12, 6) AS interest_rate,
       coalesce(ftp, 0)::DECIMAL(12, 6) AS vof_cof_rate,
       coalesce(ftp - rate, 0)::DECIMAL(12, 6) AS margin
FROM (${day_readiness})
JOIN funding_indicators ON status = 'ok' AND funding_id <> -1
LEFT JOIN (FROM lines JOIN averages USING (day, code)) ON day = process_dt AND code = funding_code
