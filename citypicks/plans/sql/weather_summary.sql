WITH $common
SELECT main, coalesce(CAST(temp AS VARCHAR), 'None') || '°C' AS temp_label,
       array_to_string(list_transform(regexp_extract_all(description, '(\pL+|[^\pL]+)', 1),
                                      lambda r: upper(r[1]) || lower(r[2:])), '') AS title,
       CASE WHEN contains(main, 'Rain') THEN 'INDOOR MODE' ELSE 'OUTDOOR MODE' END AS area_mode,
       CASE WHEN contains(main, 'Rain') THEN 'Waspada' ELSE 'Aman' END AS area_note
FROM instant_weather
