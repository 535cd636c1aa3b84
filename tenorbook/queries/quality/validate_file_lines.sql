SELECT book, file_id, line_no, reason, column_name FROM (${parsed_lines}) WHERE reason IS NOT NULL
