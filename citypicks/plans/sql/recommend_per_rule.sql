WITH $common
SELECT g.day_category, g.start_hour, g.end_hour, g.rekomendasi_prioritas, t.archetype, t.nama_tempat, t.lat, t.lon,
       t.kategori, t.score, t.metode, t.rank_urutan
FROM rule_groups g JOIN set_top10 t ON t.categories = g.categories
