WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
           FROM line_drops)
SELECT file_name, count(*) AS lines, max(line_no) AS max_line_no, count(*) FILTER (WHERE t = '') AS empty_lines,
       count(*) FILTER (WHERE strpos(t, ':') = 0) AS unkeyed_lines, count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS bom
FROM l GROUP BY file_name
