WITH RECURSIVE closes AS (SELECT * FROM (${month_closes}) WHERE book = 'ln'),
running AS (SELECT process_dt, account_id, band FROM (${staged_loans}) WHERE close_date IS NULL),
states AS (SELECT unnest(['current', '1-30', '31-60', '61-90', '91+', 'gone']) AS state),
moves AS (
    SELECT a.band AS state, coalesce(b.band, 'gone') AS target, count(*) AS n
    FROM closes
    JOIN running a ON a.process_dt = previous_dt
    LEFT JOIN running b ON b.process_dt = close_dt AND b.account_id = a.account_id
    GROUP BY ALL
),
chances AS (
    SELECT state, coalesce(target, state) AS target,
           coalesce(n / sum(n) OVER (PARTITION BY state), 1) AS chance
    FROM states LEFT JOIN moves USING (state)
),
ahead(months_ahead, state, expected) AS (
    SELECT 0, band, count(*)::DOUBLE
    FROM running
    WHERE process_dt = (SELECT max(close_dt) FROM closes)
    GROUP BY band
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected * chance)
    FROM ahead JOIN chances USING (state)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT months_ahead, state, coalesce(expected, 0) AS expected_accounts
FROM (SELECT unnest(range(13))::INTEGER AS months_ahead, state FROM states)
LEFT JOIN ahead USING (months_ahead, state)
