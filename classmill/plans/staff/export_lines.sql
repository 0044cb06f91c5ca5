-- Every non-empty line of every export as its unquoted fields, beside the file's header.
WITH files AS (
    SELECT path, list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                             lambda line: line <> '') AS lines
    FROM employee_files
), parsed AS (
    SELECT path, generate_subscripts(lines, 1) AS line_number,
           list_transform(regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM files
)
SELECT *, first(fields) OVER (PARTITION BY path ORDER BY line_number) AS header FROM parsed
