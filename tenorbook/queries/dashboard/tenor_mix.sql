WITH shown AS (
    SELECT process_dt, funding_code, lower(funding_code[:2]) AS book,
           regexp_replace(funding_name, '^[a-z][.] ', '') AS label, balance,
           sum(balance) OVER (PARTITION BY process_dt, funding_code[:2]) AS ring
    FROM (${backfill_summary}) JOIN funding_indicators USING (funding_id)
    WHERE balance > 0 AND regexp_full_match(funding_code, 'DP0100([1-9]|10)|LN0100[1-8]')
)
SELECT * EXCLUDE (ring), @ratio[100 * balance::HUGEINT | ring | 0]::INTEGER AS share_pct
FROM shown
