SELECT book, row_count FROM (${post_import_checks})
