SELECT book, process_dt, account_id, correction_id, change_kind = 'delete' AS is_deleted,
       m.customer_id, m.interest_rate, m.vof_cof_rate, m.balance, m.funding_id
FROM (${winning_corrections})
LEFT JOIN (${merge_snapshot_corrections}) m USING (book, process_dt, account_id)
