SELECT book, control_rows, control_balance, control_rate FROM (${post_import_checks})
