WITH headers AS (
    SELECT file_name, line_text AS header, string_split(line_text, ',') AS names FROM export_lines WHERE line_no = 1
), cells AS (
    SELECT h.file_name, position, names[position] AS column_name, l.line_id, fields[position] AS cell
    FROM (SELECT *, generate_subscripts(names, 1)::INT AS position FROM headers) h
    LEFT JOIN split_lines l
        ON l.file_name = h.file_name AND line_no <> 1 AND line_text NOT IN ('', header) AND len(fields) = len(names)
)
SELECT file_name, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(cell SIMILAR TO '-?[0-9]+') AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count, count(line_id) - count(cell) AS null_count
FROM cells
GROUP BY file_name, position, column_name
