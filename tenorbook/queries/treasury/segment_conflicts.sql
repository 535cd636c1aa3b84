WITH marked AS (
    SELECT customer_id, process_dt, if(book = 'dp', account_type, customer_type) AS label,
           label IS NOT DISTINCT FROM 'Business' AS business
    FROM (${both_books})
),
days AS (
    SELECT *, if(bool_or(business) OVER day AND NOT bool_and(business) OVER day, process_dt, NULL)
                  AS conflict_dt
    FROM marked
    WINDOW day AS (PARTITION BY customer_id, process_dt)
)
SELECT customer_id,
       count(DISTINCT conflict_dt)::INTEGER AS conflict_days,
       min(conflict_dt) AS first_conflict_dt,
       max(conflict_dt) AS last_conflict_dt,
       count(*) FILTER (business) AS business_rows,
       count(*) FILTER (NOT business) AS individual_rows,
       count(*) FILTER (NOT business AND translate(trim(label, ' '), 'BUSINE', 'busine') = 'business')
           AS near_miss_rows
FROM days
GROUP BY customer_id
HAVING conflict_days > 0 OR near_miss_rows > 0
