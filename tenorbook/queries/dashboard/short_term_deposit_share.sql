WITH held AS (
    SELECT process_dt,
           sum(if(funding_code IN ('DP01002', 'DP01003', 'DP01004'), balance, 0))::BIGINT
               AS short_term_balance,
           sum(if(funding_code = 'DP01', balance, 0))::BIGINT AS deposit_balance,
           sum(if(funding_code = 'DP01003', balance, 0)) AS one_to_five
    FROM (${publish_report_view})
    GROUP BY process_dt
)
SELECT * EXCLUDE (one_to_five),
       short_term_balance / nullif(deposit_balance, 0) AS short_term_share,
       one_to_five / nullif(deposit_balance, 0) AS one_to_five_month_share
FROM held
