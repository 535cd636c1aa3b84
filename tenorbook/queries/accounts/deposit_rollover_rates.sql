WITH terms AS (${term_deposits}),
due AS (
    SELECT customer_id, maturity_date AS day, count(*) AS accounts, sum(amount) AS paid_out
    FROM terms
    WHERE matured
    GROUP BY ALL
),
opened AS (SELECT customer_id, open_date AS day, sum(amount) AS paid_in FROM terms GROUP BY ALL)
SELECT date_trunc('month', day)::DATE AS month_start,
       sum(accounts)::BIGINT AS matured_accounts,
       sum(paid_out)::BIGINT AS matured_amount,
       sum(least(paid_out, coalesce(paid_in, 0)))::BIGINT AS rolled_amount,
       rolled_amount / nullif(matured_amount, 0) AS rollover_rate
FROM due LEFT JOIN opened USING (customer_id, day)
GROUP BY month_start
