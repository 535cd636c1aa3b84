WITH effects AS (
    SELECT process_dt, book, shock,
           if(balance > 0 AND interest_rate IS NOT NULL, balance::DECIMAL(24, 0), 0)
           * CASE WHEN shock > 0 OR interest_rate + shock >= 0 THEN shock
                  WHEN interest_rate < 0 THEN 0
                  ELSE coalesce(-interest_rate, 0) END
           * CASE WHEN maturity_date IS NULL THEN if(book = 'dp', 365, 0)
                  ELSE least(greatest(365 - (maturity_date - process_dt), 0), 365) END AS effect
    FROM (${both_books}), (VALUES (-2), (-1), (1), (2)) shocks(shock)
)
SELECT process_dt, shock,
       @ratio[sum(effect) FILTER (book = 'dp') | 36500 | 2]::DECIMAL(24, 2) AS deposit_cost_change,
       @ratio[sum(effect) FILTER (book = 'ln') | 36500 | 2]::DECIMAL(24, 2) AS loan_income_change,
       (loan_income_change - deposit_cost_change)::DECIMAL(24, 2) AS net_change
FROM effects
GROUP BY process_dt, shock
HAVING count(DISTINCT book) = 2
