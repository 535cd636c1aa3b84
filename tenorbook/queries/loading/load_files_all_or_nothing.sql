WITH RECURSIVE parsed AS (${parsed_lines}),
files AS (
    SELECT book, file_id, row_number() OVER (PARTITION BY book ORDER BY file_id) AS turn,
           count(line_no) AS data_lines, count(reason) AS invalid_lines,
           CASE WHEN count(reason) > 0 THEN 'invalid_lines'
                WHEN count(line_no) > count(DISTINCT (process_dt, account_id)) THEN 'repeated_key'
                WHEN count(stored.funding_id) > 0 THEN 'key_exists' END AS fault
    FROM (SELECT 'dp' AS book, file_id FROM deposit_file_lines
          UNION SELECT 'ln', file_id FROM loan_file_lines)
    LEFT JOIN parsed USING (book, file_id)
    LEFT JOIN (${both_books}) stored USING (book, process_dt, account_id)
    GROUP BY book, file_id
),
sharing AS (
    SELECT book, a.file_id, list(DISTINCT b.file_id) AS rivals
    FROM parsed a JOIN parsed b USING (book, process_dt, account_id)
    GROUP BY book, a.file_id
),
loading(book, turn, loaded) AS (
    SELECT DISTINCT book, 0::BIGINT, []::BIGINT[] FROM files
    UNION ALL
    SELECT f.book, f.turn,
           if(fault IS NULL AND NOT list_has_any(loaded, coalesce(rivals, [])),
              list_append(loaded, f.file_id), loaded)
    FROM loading l
    JOIN files f ON f.book = l.book AND f.turn = l.turn + 1
    LEFT JOIN sharing s ON s.book = f.book AND s.file_id = f.file_id
)
SELECT book, file_id, data_lines, invalid_lines,
       coalesce(fault, if(list_contains(loaded, file_id), 'loaded', 'key_exists')) AS verdict,
       if(verdict = 'loaded', data_lines, 0) AS rows_added
FROM files JOIN loading USING (book, turn)
