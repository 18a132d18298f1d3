WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
           FROM line_drops)
SELECT file_name, line_no, t AS line, t = '' AS empty FROM l WHERE strpos(t, ':') = 0
