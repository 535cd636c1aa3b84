WITH banded AS (
    SELECT book, process_dt, balance,
           CASE WHEN maturity_date IS NULL THEN if(book = 'dp', 1, 9)
                ELSE 2 + len([edge FOR edge IN [0, 7, 30, 90, 180, 365, 1825]
                              IF edge < maturity_date - process_dt]) END AS band
    FROM (${both_books})
),
rungs AS (
    SELECT process_dt, unnest(range(1, 10))::INTEGER AS band
    FROM (SELECT process_dt FROM deposit_snapshots INTERSECT SELECT process_dt FROM loan_snapshots)
),
held AS (
    SELECT process_dt, rungs.band,
           coalesce(sum(balance) FILTER (book = 'dp'), 0)::BIGINT AS deposit_balance,
           coalesce(sum(balance) FILTER (book = 'ln'), 0)::BIGINT AS loan_balance,
           loan_balance - deposit_balance AS gap
    FROM rungs LEFT JOIN banded USING (process_dt, band)
    GROUP BY process_dt, rungs.band
)
SELECT *, (sum(gap) OVER (PARTITION BY process_dt ORDER BY band))::BIGINT AS cumulative_gap
FROM held
