WITH $common
SELECT file_name, CAST(u.i AS INTEGER) AS position, names[u.i] AS column_name
FROM survey_header, unnest(range(1, len(names) + 1)) AS u(i)
