WITH controls AS (
    SELECT process_dt, book, count(*) AS control_rows, sum(balance)::BIGINT AS control_balance,
           @ratio[sum(interest_rate) | count(interest_rate) | 2]::DECIMAL(8, 2) AS control_rate
    FROM (${both_books})
    GROUP BY process_dt, book
),
lines AS (
    SELECT *, funding_code IN ('DP01', 'LN01') AS is_total,
           regexp_full_match(funding_code, 'DP0100([1-9]|10)|LN0100([1-9]|1[0-3])') AS is_bucket,
           regexp_full_match(funding_code, '(DP|LN)0200[12]') AS is_segment
    FROM (${publish_report_view})
),
reported AS (
    SELECT process_dt, book,
           max(interest_rate) FILTER (is_total) AS reported_rate,
           (sum(balance) FILTER (is_bucket))::BIGINT AS bucket_balance,
           (sum(acct_cnt) FILTER (is_bucket))::BIGINT AS bucket_accounts,
           (sum(balance) FILTER (is_segment))::BIGINT AS segment_balance,
           (sum(avg_balance_mtd) FILTER (is_bucket) - sum(avg_balance_mtd) FILTER (is_total))
               ::DECIMAL(22, 2) AS avg_gap,
           sum(balance) FILTER (is_total) AS total
    FROM lines
    GROUP BY process_dt, book
)
SELECT * EXCLUDE (total),
       total = control_balance AND bucket_balance = control_balance
       AND segment_balance = control_balance AND bucket_accounts = control_rows AS ties_out
FROM controls JOIN reported USING (process_dt, book)
