WITH $common
SELECT archetype, nama_tempat, lat, lon, kategori, score, metode FROM candidates WHERE metode = 'Global Top (Fallback)'
