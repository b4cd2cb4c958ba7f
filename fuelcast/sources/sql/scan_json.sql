-- uses: parsed_lines
SELECT * EXCLUDE (line_id, folder_date, doc, is_blank) FROM parsed_lines WHERE NOT is_blank
