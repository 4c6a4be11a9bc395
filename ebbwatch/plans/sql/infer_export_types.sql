-- The narrowest type of each column of each export file.
SELECT file_name, column_name,
       CASE count(value)
           WHEN 0 THEN 'empty'
           WHEN count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]{1,18}')) THEN 'bigint'
           WHEN count(as_number) THEN 'double'
           WHEN count(as_day) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(value) AS value_count,
       count(*) - count(value) AS null_count
FROM ({{export_fields}})
GROUP BY file_name, column_name
