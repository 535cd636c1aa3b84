SELECT process_dt,
       deposits / 1e9 AS deposits_bn,
       loans / 1e9 AS loans_bn,
       loans / nullif(deposits, 0) AS ldr,
       CASE WHEN ldr IS NULL THEN NULL
            WHEN 100 * loans * sign(deposits) < 85 * abs(deposits) THEN 'green'
            WHEN 100 * loans * sign(deposits) > 90 * abs(deposits) THEN 'red'
            ELSE 'yellow' END AS ldr_band,
       paid AS deposit_rate,
       earned AS loan_rate,
       (earned - paid)::DECIMAL(8, 2) AS net_spread,
       margin_on_deposits AS deposit_margin,
       margin_on_loans AS loan_margin,
       on_demand / nullif(by_tenor, 0) AS demand_share,
       strftime(process_dt, '%d/%m/%Y') AS as_of
FROM (${headline_lines})
