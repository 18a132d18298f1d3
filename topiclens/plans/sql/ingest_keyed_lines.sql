WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
           FROM line_drops)
SELECT file_name, line_no,
       CASE WHEN strpos(t, ':') > 0 THEN left(t, strpos(t, ':') - 1) END AS key,
       CASE WHEN strpos(t, ':') > 0 THEN substr(t, strpos(t, ':') + 1) ELSE t END AS value
FROM l
