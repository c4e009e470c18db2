SELECT file_name, unhex(string_agg(hex(line), '0A' ORDER BY line_no)) AS content,
       octet_length(unhex(string_agg(hex(line), '0A' ORDER BY line_no))) AS size
FROM survey_lines GROUP BY file_name
