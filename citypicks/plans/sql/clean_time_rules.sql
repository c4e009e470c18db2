WITH $common
SELECT day_category, start_hour, end_hour, phase_name, status_kampus, status_sosial, rekomendasi_prioritas,
       labels, categories
FROM rules_clean
