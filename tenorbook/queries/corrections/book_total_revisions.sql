WITH given AS (${both_books}), usable AS (${usable_corrections}),
moments AS (
    SELECT book, process_dt, received_at::DATE AS known_on, count(*) AS corrections
    FROM usable
    GROUP BY ALL
),
versions AS (
    SELECT book, process_dt, account_id, received_at, correction_id, change_kind, balance FROM usable
    UNION ALL
    SELECT book, process_dt, account_id, NULL, NULL, 'upsert', balance FROM given
),
known AS (
    SELECT * FROM moments JOIN versions USING (book, process_dt)
    WHERE received_at IS NULL OR received_at::DATE <= known_on
    QUALIFY row_number() OVER (PARTITION BY book, process_dt, known_on, account_id
                               ORDER BY received_at DESC NULLS LAST, correction_id DESC) = 1
),
totals AS (
    SELECT book, process_dt, known_on, corrections,
           count(*) FILTER (change_kind = 'upsert') AS acct_cnt,
           coalesce(sum(balance) FILTER (change_kind = 'upsert'), 0)::BIGINT AS balance
    FROM known
    GROUP BY ALL
),
at_first AS (SELECT book, process_dt, sum(balance)::BIGINT AS first_balance FROM given GROUP BY ALL)
SELECT * EXCLUDE (first_balance),
       balance - coalesce(lag(balance) OVER (PARTITION BY book, process_dt ORDER BY known_on),
                          first_balance, 0) AS revision
FROM totals LEFT JOIN at_first USING (book, process_dt)
