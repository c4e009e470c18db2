WITH $common
SELECT file_name, line_no,
       map_from_entries(list_filter(list_transform(range(len(names)), lambda i: {'k': names[i + 1], 'v': vals[i + 1], 'i': i + 1}),
                                    lambda e: list_position(names, e.k) = e.i).list_transform(lambda e: {'key': e.k, 'value': e.v})) AS fields
FROM survey_records
