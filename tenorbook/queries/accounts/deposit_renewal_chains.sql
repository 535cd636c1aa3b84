WITH RECURSIVE terms AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id, open_date ORDER BY account_id) AS opened_as,
           row_number() OVER (PARTITION BY customer_id, maturity_date, matured ORDER BY account_id)
               AS matured_as
    FROM (${term_deposits})
),
links AS (
    SELECT o.account_id AS old_id, n.account_id AS new_id
    FROM terms o
    JOIN terms n ON n.customer_id = o.customer_id AND n.open_date = o.maturity_date
                AND n.opened_as = o.matured_as
    WHERE o.matured
),
chains(account_id, root_account_id, renewals, chain_open_date) AS (
    SELECT account_id, account_id, 0, open_date
    FROM terms
    WHERE account_id NOT IN (SELECT new_id FROM links)
    UNION ALL
    SELECT new_id, root_account_id, renewals + 1, chain_open_date
    FROM chains JOIN links ON old_id = account_id
)
SELECT account_id, customer_id, root_account_id, renewals, chain_open_date,
       (maturity_date - chain_open_date)::INTEGER AS chain_days,
       account_id NOT IN (SELECT old_id FROM links) AS is_last
FROM terms JOIN chains USING (account_id)
