WITH $common,
ticks AS (
  SELECT DISTINCT epoch_us(requested_at) - epoch_us(requested_at) % 3600000000 AS tick_us FROM dashboard_requests),
tick_ctx AS (
  SELECT k.tick_us, CAST(make_timestamp(k.tick_us + 28800000000) AS DATE) AS local_date,
         CAST(hour(make_timestamp(k.tick_us + 28800000000)) AS INTEGER) AS local_hour
  FROM ticks k),
tick_day AS (
  SELECT x.*, CASE WHEN hd.date IS NOT NULL THEN 'Minggu' ELSE dn.day_category END AS day_category
  FROM tick_ctx x JOIN day_names dn ON dn.idx = isodow(x.local_date) LEFT JOIN holiday_dates hd ON hd.date = x.local_date),
tick_sets AS (
  SELECT x.tick_us, coalesce(c.categories, []::VARCHAR[]) AS categories
  FROM tick_day x LEFT JOIN rule_cells c ON c.day_category = x.day_category AND c.hour = x.local_hour),
tick_weather AS (
  SELECT k.tick_us,
         (SELECT t.main FROM readings_triple t WHERE epoch_us(t.fetched_at) <= k.tick_us
          ORDER BY t.fetched_at DESC, t.reading_id DESC LIMIT 1) AS main
  FROM ticks k)
SELECT make_timestamp(s.tick_us) AS hour_start, r.archetype, r.nama_tempat, r.lat, r.lon, r.kategori, r.score, r.metode,
       CASE WHEN contains(coalesce(w.main, 'Clouds'), 'Rain') AND r.kategori NOT IN (SELECT kategori FROM indoor)
            THEN 'Strategi : Cuaca hujan. Bawa payung atau cari opsi indoor.'
            ELSE 'Strategi : Cuaca mendukung. Segera meluncur!' END AS pesan_strategi,
       CASE WHEN contains(coalesce(w.main, 'Clouds'), 'Rain') AND r.kategori NOT IN (SELECT kategori FROM indoor)
            THEN '#9d174d' ELSE '#f9a8d4' END AS warna_border,
       r.rank_urutan
FROM tick_sets s JOIN tick_weather w USING (tick_us) JOIN set_top10 r ON r.categories = s.categories
