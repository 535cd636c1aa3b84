WITH published AS (
    SELECT process_dt, count(request_id) AS calls,
           min(requested_at) FILTER (status = 'ok') AS first_published,
           max(requested_at) FILTER (status = 'ok') AS last_published
    FROM (${run_readiness})
    LEFT JOIN (SELECT DISTINCT * FROM run_requests)
           ON process_dt = coalesce(run_date, requested_at::DATE - 1)
    GROUP BY process_dt
),
counted AS (
    SELECT p.*, (first_published::DATE - p.process_dt)::INTEGER AS delay_days,
           count(correction_id) AS pending_corrections,
           count(correction_id) FILTER (c.process_dt = p.process_dt) AS own_corrections
    FROM published p
    LEFT JOIN (${usable_corrections}) c
           ON c.process_dt BETWEEN date_trunc('month', p.process_dt) AND p.process_dt
          AND received_at > coalesce(last_published, '-infinity')
    GROUP BY ALL
)
SELECT *,
       CASE WHEN calls = 0 THEN 'never_run'
            WHEN last_published IS NULL THEN 'failed'
            WHEN own_corrections > 0 THEN 'stale_figures'
            WHEN pending_corrections > 0 THEN 'stale_average'
            ELSE 'fresh' END AS state
FROM counted
