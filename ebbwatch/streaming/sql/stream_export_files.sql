-- The ledger of loaded export files.
SELECT file_name,
       count(*) - count(reason) AS accepted_lines,
       count(reason) AS rejected_lines,
       min(date) FILTER (reason IS NULL) AS first_date,
       max(date) FILTER (reason IS NULL) AS last_date
FROM ({{judged_export_lines}})
GROUP BY file_name
