WITH headers AS (
    SELECT feed, file_name, min(line_text) AS header, string_split(header, ',') AS names
    FROM export_lines WHERE line_no = 1 GROUP BY feed, file_name
), records AS (
    SELECT feed, names, fields, (len(fields) = len(names)) IS TRUE AS fits
    FROM split_lines JOIN headers USING (feed, file_name) WHERE line_no <> 1 AND line_text NOT IN ('', header)
), cells AS (
    SELECT feed, column_name, fits, fields[list_position(names, column_name)] AS field,
           CASE WHEN fits AND field NOT IN (
               'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END AS cell
    FROM (SELECT DISTINCT feed, unnest(names) AS column_name FROM headers) LEFT JOIN records USING (feed)
)
SELECT feed, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(cell SIMILAR TO '-?[0-9]+') AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'double'
            ELSE 'string' END AS data_type,
       count(*) FILTER (fits) - count(cell) AS null_count,
       CASE data_type WHEN 'string' THEN count(DISTINCT cell)
                      WHEN 'boolean' THEN count(DISTINCT lower(cell))
                      WHEN 'bigint' THEN count(DISTINCT try_cast(cell AS BIGINT))
                      ELSE count(DISTINCT try_cast(cell AS DOUBLE)) END AS distinct_count,
       count(*) FILTER (fits) AS row_count, count(*) FILTER (NOT fits) AS refused_lines
FROM cells
GROUP BY feed, column_name
