WITH $common
SELECT file_name, line_no, text FROM survey_unwrapped
