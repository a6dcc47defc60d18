SELECT feed, file_name, count(*) FILTER (status = 'ok') AS loaded_rows,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       count(*) FILTER (status = 'bad_value') AS bad_value_lines
FROM judged_lines
GROUP BY feed, file_name
