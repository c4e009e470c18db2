WITH $common
SELECT file_name, line_no, encoding, text FROM survey_decoded
