WITH $common
SELECT archetype, nama_tempat, lat, lon, kategori, score, metode, pesan_strategi, warna_border, rank_urutan
FROM recommend_top10
