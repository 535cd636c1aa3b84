SELECT later.*,
       CASE WHEN earlier.funding_id IS NULL THEN 'new'
            WHEN earlier = later THEN 'same'
            ELSE 'changed' END AS change
FROM (${corrected_summary}) later
LEFT JOIN (${backfill_summary}) earlier
       ON earlier.process_dt = later.process_dt AND earlier.funding_id = later.funding_id
WHERE EXISTS (FROM (${usable_corrections}) c
              WHERE c.process_dt BETWEEN date_trunc('month', later.process_dt) AND later.process_dt)
