-- Whether each date of `snapshots`, or of the report year, passes the daily run's guards.
WITH classified AS (${classified_rows}),
days AS (
    SELECT DATE '2023-01-01' + range::INTEGER AS process_dt FROM range(365)
    UNION SELECT process_dt FROM classified
),
counted AS (
    SELECT process_dt,
           count(*) FILTER (book = 'dp') AS deposit_rows,
           count(*) FILTER (book = 'ln') AS loan_rows
    FROM days LEFT JOIN classified USING (process_dt)
    GROUP BY process_dt
),
without_bucket AS (SELECT DISTINCT process_dt AS day FROM classified WHERE bucket_id = -1),
without_line AS (
    SELECT DISTINCT process_dt FROM classified
    WHERE segment_code NOT IN (SELECT funding_code FROM funding_indicators)
       OR upper(book) || '01' NOT IN (SELECT funding_code FROM funding_indicators)
),
only_nulls AS (
    SELECT process_dt FROM classified
    GROUP BY GROUPING SETS ((process_dt, bucket_code), (process_dt, segment_code))
    HAVING least(count(balance), count(interest_rate), count(vof_cof_rate)) = 0
)
SELECT *,
       CASE WHEN deposit_rows + loan_rows = 0 THEN 'no_input'
            WHEN deposit_rows = 0 OR loan_rows = 0 THEN 'one_book'
            WHEN process_dt IN (FROM without_line)
              OR EXISTS (FROM without_bucket
                         WHERE day BETWEEN date_trunc('month', process_dt) AND process_dt)
                 THEN 'unclassified'
            WHEN process_dt IN (FROM only_nulls) THEN 'null_measure'
            ELSE 'ok' END AS status
FROM counted
