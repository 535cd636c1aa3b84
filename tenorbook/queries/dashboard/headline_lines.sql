-- The report view's headline lines, side by side for each date.
SELECT process_dt,
       sum(balance) FILTER (funding_code = 'DP') AS deposits,
       sum(balance) FILTER (funding_code = 'LN') AS loans,
       sum(balance) FILTER (funding_code = 'DP01') AS by_tenor,
       sum(balance) FILTER (funding_code = 'DP01001') AS on_demand,
       max(interest_rate) FILTER (funding_code = 'DP') AS paid,
       max(interest_rate) FILTER (funding_code = 'LN') AS earned,
       max(margin) FILTER (funding_code = 'DP') AS margin_on_deposits,
       max(margin) FILTER (funding_code = 'LN') AS margin_on_loans
FROM (${publish_report_view})
GROUP BY process_dt
