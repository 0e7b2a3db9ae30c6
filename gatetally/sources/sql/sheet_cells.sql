-- The lines of the CSV files, split into trimmed cells.
SELECT file_name, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda cell: nullif(trim(
               CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END), '')
       ) AS cells
FROM file_lines WHERE file_name LIKE '%.csv'
