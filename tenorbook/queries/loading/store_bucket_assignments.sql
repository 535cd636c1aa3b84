WITH assigned AS (
    SELECT book, process_dt, balance, funding_id AS old_id,
           if(funding_id = -1 AND process_dt BETWEEN DATE '2023-12-01' AND DATE '2023-12-15',
              bucket_id, funding_id) AS new_id
    FROM (${classified_books})
)
SELECT book, process_dt, new_id AS funding_id, count(*) AS row_count,
       count(*) FILTER (new_id <> old_id) AS assigned_rows, sum(balance)::BIGINT AS balance
FROM assigned
GROUP BY book, process_dt, new_id
