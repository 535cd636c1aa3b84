WITH summary AS (${backfill_summary})
SELECT s.process_dt, i.funding_code, s.balance,
       d.process_dt AS previous_dt,
       s.balance - d.balance AS day_change,
       (s.interest_rate - d.interest_rate)::DECIMAL(12, 6) AS rate_change,
       s.balance - m.balance AS month_change,
       s.balance - y.balance AS year_change
FROM summary s
JOIN funding_indicators i ON i.funding_id = s.funding_id
ASOF LEFT JOIN summary d ON d.funding_id = s.funding_id AND d.process_dt < s.process_dt
ASOF LEFT JOIN summary m
     ON m.funding_id = s.funding_id AND m.process_dt < date_trunc('month', s.process_dt)::DATE
ASOF LEFT JOIN summary y
     ON y.funding_id = s.funding_id AND y.process_dt >= date_trunc('year', s.process_dt)::DATE
