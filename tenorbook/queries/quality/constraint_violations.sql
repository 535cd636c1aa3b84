WITH accounts AS (
    SELECT 'deposit_snapshots' AS source, * FROM deposit_snapshots
    UNION ALL BY NAME SELECT 'loan_snapshots' AS source, * FROM loan_snapshots
    UNION ALL BY NAME SELECT 'staged_deposits' AS source, * FROM staged_deposits
    UNION ALL BY NAME SELECT 'staged_loans' AS source, * FROM staged_loans
),
books AS (
    SELECT source_table, unnest([
        ('not_null', 'process_dt', count(source) - count(process_dt)),
        ('not_null', 'account_id', count(source) - count(account_id)),
        ('not_null', 'customer_id', count(source) - count(customer_id)),
        ('not_null', 'funding_id', count(source) - count(funding_id)),
        ('max_length', 'account_type', count(*) FILTER (length(account_type) > 50)),
        ('max_length', 'customer_type', count(*) FILTER (length(customer_type) > 50)),
        ('primary_key', 'process_dt, account_id',
         count(process_dt || '/' || account_id) - count(DISTINCT process_dt || '/' || account_id))
    ]) AS finding
    FROM unnest(['deposit_snapshots', 'loan_snapshots', 'staged_deposits', 'staged_loans'])
         names(source_table)
    LEFT JOIN accounts ON source = source_table
    GROUP BY source_table
),
others AS (
    SELECT 'loan_snapshots', ('not_null', 'day_past_due', count(*) - count(day_past_due))
    FROM loan_snapshots
    UNION ALL
    SELECT 'staged_loans', ('not_null', 'day_past_due', count(*) - count(day_past_due))
    FROM staged_loans
    UNION ALL
    SELECT 'funding_indicators', unnest([
        ('not_null', 'funding_id', count(*) - count(funding_id)),
        ('not_null', 'funding_code', count(*) - count(funding_code)),
        ('not_null', 'funding_name', count(*) - count(funding_name)),
        ('not_null', 'funding_level', count(*) - count(funding_level)),
        ('not_null', 'sort_order', count(*) - count(sort_order)),
        ('not_null', 'rec_created_dt', count(*) - count(rec_created_dt)),
        ('not_null', 'rec_updated_dt', count(*) - count(rec_updated_dt)),
        ('max_length', 'funding_code', count(*) FILTER (length(funding_code) > 30)),
        ('max_length', 'funding_name', count(*) FILTER (length(funding_name) > 255)),
        ('primary_key', 'funding_id', count(funding_id) - count(DISTINCT funding_id)),
        ('unique', 'funding_code', count(funding_code) - count(DISTINCT funding_code))
    ])
    FROM funding_indicators
    UNION ALL
    SELECT 'run_log', unnest([
        ('not_null', 'log_id', count(*) - count(log_id)),
        ('not_null', 'procedure_name', count(*) - count(procedure_name)),
        ('not_null', 'start_time', count(*) - count(start_time)),
        ('not_null', 'rec_created_dt', count(*) - count(rec_created_dt)),
        ('max_length', 'procedure_name', count(*) FILTER (length(procedure_name) > 50)),
        ('primary_key', 'log_id', count(log_id) - count(DISTINCT log_id))
    ])
    FROM run_log
)
SELECT source_table, finding[1] AS rule, finding[2] AS column_name, finding[3] AS violations
FROM (FROM books UNION ALL FROM others)
