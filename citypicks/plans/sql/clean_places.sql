WITH $common
SELECT nama_tempat, kategori, lat, lon FROM places_clean
