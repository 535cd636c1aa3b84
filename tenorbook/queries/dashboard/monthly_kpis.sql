WITH selection AS (
    SELECT *, strftime(process_dt, '%Y-%m') AS month
    FROM (${headline_lines})
    WHERE year(process_dt) = 2023
)
SELECT coalesce(month, 'ALL') AS period,
       count(*)::INTEGER AS day_count,
       sum(deposits) / 1e9 AS deposits_bn,
       sum(loans) / 1e9 AS loans_bn,
       sum(loans) / nullif(sum(deposits), 0) AS ldr,
       sum(on_demand) / nullif(sum(by_tenor), 0) AS demand_share,
       avg(paid) AS deposit_rate,
       avg(earned) AS loan_rate,
       avg(earned - paid) AS net_spread,
       avg(margin_on_deposits) AS deposit_margin,
       avg(margin_on_loans) AS loan_margin,
       (SELECT max(process_dt) FROM selection) AS as_of
FROM selection
GROUP BY ROLLUP (month)
