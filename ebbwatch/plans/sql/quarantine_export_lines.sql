-- The export lines that cannot be loaded.
SELECT file_name, line_no, line_text, reason
FROM ({{judged_export_lines}})
WHERE reason IS NOT NULL
