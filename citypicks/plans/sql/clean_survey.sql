WITH $common
SELECT file_name, line_no, archetype, timestamp, gender, ciri_fisik, habitat FROM survey_clean
