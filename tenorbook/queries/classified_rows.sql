-- The rows of `snapshots` with their bucket and segment.
WITH tenor_ranges(book, code, shortest, longest) AS (
    VALUES ('dp', 'DP01002', 1, 24), ('dp', 'DP01003', 25, 165), ('dp', 'DP01004', 166, 195),
           ('dp', 'DP01005', 196, 225), ('dp', 'DP01006', 226, 345), ('dp', 'DP01007', 346, 375),
           ('dp', 'DP01008', 376, 405), ('dp', 'DP01009', 406, 705),
           ('ln', 'LN01004', -9999999, 365), ('ln', 'LN01005', 366, 1825),
           ('ln', 'LN01006', 1826, 3650), ('ln', 'LN01007', 3651, 5475)
),
products(book, code, account_type) AS (
    VALUES ('ln', 'LN01002', 'CV CCSTK'), ('ln', 'LN01003', 'CV VND LS USD')
),
set_by_hand AS (
    SELECT funding_id, funding_code AS code, lower(funding_code[:2]) AS book
    FROM funding_indicators
    WHERE regexp_full_match(funding_code, 'DP0100([1-9]|10)|LN0100([1-9]|1[0-3])')
),
coded AS (
    SELECT s.*,
           (maturity_date - open_date)::INTEGER AS tenor_days,
           coalesce(h.code,
                    if(s.book = 'dp' AND maturity_date IS NULL, 'DP01001', NULL),
                    if(s.book = 'ln' AND day_past_due > 0, 'LN01001', NULL),
                    p.code,
                    t.code,
                    if(s.book = 'dp', 'DP010010', 'LN01008')) AS bucket_code,
           upper(s.book) || if(if(s.book = 'dp', s.account_type, customer_type) = 'Business',
                               '02001', '02002') AS segment_code
    FROM snapshots s
    LEFT JOIN set_by_hand h ON h.book = s.book AND h.funding_id = s.funding_id
    LEFT JOIN products p ON p.book = s.book AND p.account_type = s.account_type
    LEFT JOIN tenor_ranges t
           ON t.book = s.book AND maturity_date - open_date BETWEEN t.shortest AND t.longest
)
SELECT *,
       coalesce((SELECT min(i.funding_id) FROM funding_indicators i
                 WHERE i.funding_code = bucket_code), -1) AS bucket_id
FROM coded
