WITH measured AS (
    SELECT *, len(string_split(concat(text, lang, source), chr(10))) AS lines FROM documents
)
SELECT row_number() OVER (ORDER BY doc_id) - 1 AS record_index,
       (2 + sum(lines) OVER (ORDER BY doc_id) - lines)::BIGINT AS first_line,
       doc_id,
       nullif(nullif(text, ''), 'NaN') AS text,
       nullif(nullif(lang, ''), 'NaN') AS lang,
       nullif(nullif(source, ''), 'NaN') AS source,
       n_chars
FROM measured
