-- One row per term deposit, with its amount and whether it ran to maturity.
SELECT account_id, customer_id, open_date, maturity_date,
       (SELECT coalesce(max(balance), 0) FROM deposit_snapshots d
        WHERE d.account_id = f.account_id AND d.balance > 0) AS amount,
       EXISTS (FROM deposit_snapshots d
               WHERE d.account_id = f.account_id AND d.close_date = f.maturity_date) AS matured
FROM (${first_rows}) f
WHERE book = 'dp' AND tenor_days > 0
