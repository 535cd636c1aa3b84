WITH rated AS (
    SELECT book, process_dt, account_id, bucket_code, interest_rate,
           median(interest_rate::DECIMAL(10, 4)) OVER peers AS median_rate
    FROM (${classified_books})
    WHERE interest_rate IS NOT NULL
    WINDOW peers AS (PARTITION BY process_dt, bucket_code)
    QUALIFY count(*) OVER peers >= 4
)
SELECT *,
       (median(abs(interest_rate - median_rate)) OVER (PARTITION BY process_dt, bucket_code))
           ::DECIMAL(10, 4) AS median_deviation
FROM rated
QUALIFY abs(interest_rate - median_rate) > greatest(1, 5 * median_deviation)
