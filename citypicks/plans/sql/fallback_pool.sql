WITH $common
SELECT pool_rank, kategori, nama_tempat, lat, lon, score FROM fallback_pool
