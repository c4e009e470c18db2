WITH $common,
req AS (
  SELECT request_id, requested_at, archetype, epoch_us(requested_at) AS us,
         CAST(make_timestamp(epoch_us(requested_at) + 28800000000) AS DATE) AS local_date,
         CAST(hour(make_timestamp(epoch_us(requested_at) + 28800000000)) AS INTEGER) AS local_hour
  FROM requests_once),
req_day AS (
  SELECT r.*, CASE WHEN hd.date IS NOT NULL THEN 'Minggu' ELSE dn.day_category END AS day_category
  FROM req r JOIN day_names dn ON dn.idx = isodow(r.local_date) LEFT JOIN holiday_dates hd ON hd.date = r.local_date),
req_ctx AS (
  SELECT x.request_id, x.requested_at, x.archetype, x.us, coalesce(c.categories, []::VARCHAR[]) AS categories
  FROM req_day x LEFT JOIN rule_cells c ON c.day_category = x.day_category AND c.hour = x.local_hour),
req_weather AS (
  SELECT q.*, coalesce((SELECT t.main FROM readings_triple t WHERE epoch_us(t.fetched_at) <= q.us
                        ORDER BY t.fetched_at DESC, t.reading_id DESC LIMIT 1), 'Clouds') AS weather_main
  FROM req_ctx q),
set_options AS (
  SELECT categories, archetype, row_number() OVER (PARTITION BY categories ORDER BY position) AS position
  FROM (SELECT s.categories, p.archetype, p.position
        FROM category_sets s, archetype_preset p
        WHERE EXISTS (SELECT 1 FROM set_top10 t WHERE t.categories = s.categories AND t.archetype = p.archetype)
           OR NOT EXISTS (SELECT 1 FROM set_top10 t JOIN archetype_preset a USING (archetype)
                          WHERE t.categories = s.categories))),
req_selected AS (
  SELECT q.*,
         CASE WHEN EXISTS (SELECT 1 FROM set_options o WHERE o.categories = q.categories
                                                        AND o.archetype = coalesce(q.archetype, 'Sporty'))
              THEN coalesce(q.archetype, 'Sporty')
              ELSE (SELECT o.archetype FROM set_options o WHERE o.categories = q.categories AND o.position = 1) END AS selected
  FROM req_weather q),
req_lookup AS (
  SELECT q.request_id, q.requested_at, q.weather_main, q.selected, false AS is_fallback, t.*
  FROM req_selected q JOIN set_top10 t ON t.categories = q.categories AND t.archetype = q.selected
  UNION ALL
  SELECT q.request_id, q.requested_at, q.weather_main, q.selected, true AS is_fallback, t.*
  FROM req_selected q JOIN set_top10 t ON t.categories = q.categories AND t.archetype = 'Global'
  WHERE NOT EXISTS (SELECT 1 FROM set_top10 x WHERE x.categories = q.categories AND x.archetype = q.selected))
SELECT request_id, requested_at, selected AS selected_archetype, CAST(position AS INTEGER) AS position,
       CASE WHEN position = 1 THEN 'hero' ELSE 'alternative' END AS role, is_fallback, nama_tempat, kategori, lat, lon,
       rank_urutan,
       CASE WHEN contains(weather_main, 'Rain') AND kategori NOT IN (SELECT kategori FROM indoor)
            THEN 'Strategi : Cuaca hujan. Bawa payung atau cari opsi indoor.'
            ELSE 'Strategi : Cuaca mendukung. Segera meluncur!' END AS pesan_strategi,
       CASE WHEN contains(weather_main, 'Rain') AND kategori NOT IN (SELECT kategori FROM indoor)
            THEN '#9d174d' ELSE '#f9a8d4' END AS warna_border,
       'https://www.google.com/maps?q=' || printf('%.7f', lat) || ',' || printf('%.7f', lon) AS maps_url,
       nama_tempat || ' (' || kategori || ')' AS label, weather_main
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                   ORDER BY md5(concat_ws('|', '$seed', CAST(request_id AS VARCHAR),
                                                          CAST(rank_urutan AS VARCHAR))), rank_urutan) AS position
      FROM req_lookup)
WHERE position <= 5
