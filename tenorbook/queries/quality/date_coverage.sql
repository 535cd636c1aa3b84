SELECT book, day_count, first_date, last_date, missing_days FROM (${post_import_checks})
