SELECT book, COLUMNS('^null_') FROM (${post_import_checks})
