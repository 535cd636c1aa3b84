SELECT max(process_dt) AS as_of,
       'Figures as of ' || strftime(max(process_dt), '%d/%m/%Y')
       || '; amounts in whole currency units, rates in percent per year' AS caption
FROM (${backfill_summary})
WHERE year(process_dt) = 2023
