WITH $common,
on_map AS (
  SELECT kategori, nama_tempat, lat, lon, kategori IN (SELECT kategori FROM indoor) AS is_indoor
  FROM places_scored WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
indoor_spots AS (
  SELECT lat, lon, min({'k': kategori, 'n': nama_tempat}) AS place FROM on_map WHERE is_indoor GROUP BY lat, lon),
distances AS (
  SELECT o.*, i.place.k AS indoor_kategori, i.place.n AS indoor_nama_tempat, i.lat AS indoor_lat, i.lon AS indoor_lon,
         2 * 6371000.0 * asin(least(1, sqrt(pow(sin(radians(i.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(i.lat)) * pow(sin(radians(i.lon - o.lon) / 2), 2)))) AS distance_m
  FROM on_map o CROSS JOIN indoor_spots i WHERE NOT o.is_indoor)
SELECT kategori, nama_tempat, lat, lon, indoor_kategori, indoor_nama_tempat, indoor_lat, indoor_lon, distance_m
FROM distances
QUALIFY row_number() OVER (PARTITION BY kategori, nama_tempat, lat, lon ORDER BY distance_m, indoor_kategori, indoor_nama_tempat) = 1
