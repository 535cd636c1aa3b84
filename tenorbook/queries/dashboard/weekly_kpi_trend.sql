SELECT *, process_dt = DATE '2023-12-15' AS is_report_date
FROM (${kpi_trend})
WHERE dayname(process_dt) = 'Sunday' OR is_report_date
