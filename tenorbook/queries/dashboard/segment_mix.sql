WITH segments(segment, ending) AS (VALUES ('business', '02001'), ('individual', '02002')),
held AS (
    SELECT process_dt, segment,
           coalesce(sum(balance) FILTER (funding_code = 'DP' || ending), 0)::BIGINT AS deposit_balance,
           coalesce(sum(balance) FILTER (funding_code = 'LN' || ending), 0)::BIGINT AS loan_balance
    FROM (${publish_report_view}), segments
    GROUP BY process_dt, segment
)
SELECT *,
       deposit_balance / nullif(sum(deposit_balance) OVER day, 0) AS deposit_share,
       loan_balance / nullif(sum(loan_balance) OVER day, 0) AS loan_share,
       deposit_balance - loan_balance AS funding_surplus
FROM held
WINDOW day AS (PARTITION BY process_dt)
