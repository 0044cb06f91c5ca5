WITH cells AS (
    SELECT path, line_number > 1 AND len(fields) = len(header) AS used, unnest(header) AS column_name,
           unnest(if(line_number > 1 AND len(fields) = len(header), fields, [])) AS field
    FROM $export_lines
), filled AS (SELECT *, nullif(nullif(field, ''), 'NaN') AS x FROM cells)
SELECT path, column_name, count(*) FILTER (used) AS line_count, count(x) AS filled_count,
       CASE WHEN count(x) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(x, '-?[0-9]+')) AND count(try_cast(x AS BIGINT)) = count(x) THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM filled GROUP BY path, column_name
