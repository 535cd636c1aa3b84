-- Every data line of both books with its typed fields, and its first fault if it has one.
WITH layout(name, kind, required, deposit_at, loan_at) AS (
    VALUES ('process_dt', 'date', true, 1, 1), ('account_id', 'bigint', true, 2, 2),
           ('account_type', 'text', false, 3, 3), ('customer_id', 'bigint', true, 4, 4),
           ('customer_type', 'text', false, 5, 5), ('interest_rate', 'rate', false, 6, 6),
           ('vof_rate', 'rate', false, 7, NULL), ('cof_rate', 'rate', false, NULL, 7),
           ('balance', 'bigint', false, 8, 8), ('day_past_due', 'int', true, NULL, 9),
           ('open_date', 'date', false, 9, 10), ('maturity_date', 'date', false, 10, 11),
           ('close_date', 'date', false, 11, 12)
),
lines AS (
    SELECT book, file_id, line_no,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT 'dp' AS book, * FROM deposit_file_lines
          UNION ALL SELECT 'ln', * FROM loan_file_lines)
    WHERE line_no <> 1
),
cells AS (
    SELECT book, file_id, line_no, name, required, place, fields[place] AS field,
           trim(field, ' ') AS bare,
           CASE kind
               WHEN 'text' THEN length(field) <= 50
               WHEN 'date' THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d')
                                AND bare NOT LIKE '0000%' AND try_cast(bare AS DATE) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(bare, '-?\d+')
                                  AND try_cast(bare AS BIGINT) IS NOT NULL
               WHEN 'int' THEN regexp_full_match(bare, '-?\d+')
                               AND try_cast(bare AS INTEGER) IS NOT NULL
               WHEN 'rate' THEN regexp_full_match(bare, '-?0*\d{1,4}(\.\d+)?')
                                AND NOT regexp_matches(bare, '9999\.99[5-9]')
           END AS fits
    FROM (SELECT *, if(book = 'dp', deposit_at, loan_at) AS place FROM lines, layout)
    WHERE place IS NOT NULL
),
faults AS (
    SELECT book, file_id, line_no,
           arg_min(name, place) FILTER (field IS NOT NULL AND NOT fits) AS misfit,
           arg_min(name, place) FILTER (field IS NULL AND required) AS absent
    FROM cells
    GROUP BY book, file_id, line_no
)
SELECT book, file_id, line_no,
       CASE WHEN len(fields) <> if(book = 'dp', 11, 12) THEN 'field_count'
            WHEN misfit IS NOT NULL THEN 'bad_value'
            WHEN absent IS NOT NULL THEN 'missing_value' END AS reason,
       if(reason = 'field_count', NULL, coalesce(misfit, absent)) AS column_name,
       try_cast(fields[1] AS DATE) AS process_dt,
       try_cast(fields[2] AS BIGINT) AS account_id,
       fields[3] AS account_type,
       try_cast(fields[4] AS BIGINT) AS customer_id,
       fields[5] AS customer_type,
       try_cast(fields[6] AS DECIMAL(6, 2)) AS interest_rate,
       try_cast(fields[7] AS DECIMAL(6, 2)) AS vof_cof_rate,
       try_cast(fields[8] AS BIGINT) AS balance,
       if(book = 'ln', try_cast(fields[9] AS INTEGER), NULL) AS day_past_due,
       try_cast(fields[-3] AS DATE) AS open_date,
       try_cast(fields[-2] AS DATE) AS maturity_date,
       try_cast(fields[-1] AS DATE) AS close_date
FROM lines JOIN faults USING (book, file_id, line_no)
