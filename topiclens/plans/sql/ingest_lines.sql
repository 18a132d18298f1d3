SELECT DISTINCT ON (file_name, line_no) file_name, line_no, CAST(NULL AS VARCHAR) AS key,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM line_drops
