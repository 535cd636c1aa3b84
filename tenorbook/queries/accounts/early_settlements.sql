WITH deposits AS (SELECT * FROM (${classified_books}) WHERE book = 'dp'),
ends AS (
    SELECT account_id,
           first(d ORDER BY process_dt) AS earliest,
           last(d ORDER BY process_dt) AS latest,
           last(balance ORDER BY process_dt) FILTER (balance > 0) AS settled_amount
    FROM deposits d
    GROUP BY account_id
)
SELECT account_id, latest.customer_id, earliest.maturity_date AS agreed_maturity, latest.close_date,
       (earliest.maturity_date - latest.close_date)::INTEGER AS days_early,
       latest.maturity_date IS DISTINCT FROM earliest.maturity_date AS maturity_overwritten,
       earliest.bucket_code AS first_bucket, latest.bucket_code AS last_bucket, settled_amount
FROM ends
WHERE latest.close_date < earliest.maturity_date
