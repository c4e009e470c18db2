WITH $common
SELECT kategori, nama_tempat, lat, lon, score FROM gold_locations
