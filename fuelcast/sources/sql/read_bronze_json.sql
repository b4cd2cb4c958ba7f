-- uses: parsed_lines
SELECT * EXCLUDE (line_id, folder_date, doc, is_blank) REPLACE (folder_date::VARCHAR AS effective_date)
FROM parsed_lines
WHERE NOT is_blank
