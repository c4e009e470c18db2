-- Shared definitions for the DuckDB statements of the jobs.  Inputs are the raw
-- tables registered as views under their names.
label_dictionary(label, kategori) AS (VALUES
  ('kampus', 'university'), ('kampus', 'school'), ('kampus', 'college'),
  ('perpustakaan', 'library'),
  ('toko buku', 'book_store'),
  ('museum', 'museum'), ('museum', 'arts_centre'), ('museum', 'gallery'),
  ('cafe', 'cafe'), ('cafe', 'coffee_shop'), ('cafe', 'restaurant'), ('cafe', 'fast_food'), ('cafe', 'food_court'),
  ('restoran', 'restaurant'), ('restoran', 'fast_food'), ('restoran', 'food_court'),
  ('mall', 'mall'), ('mall', 'department_store'), ('mall', 'shop'), ('mall', 'electronics'), ('mall', 'clothes'),
  ('taman kota', 'park'), ('taman kota', 'garden'), ('taman kota', 'playground'), ('taman kota', 'recreation_ground'),
  ('taman kota', 'viewpoint'), ('taman kota', 'river_bank'),
  ('tempat ibadah', 'place_of_worship'), ('tempat ibadah', 'mosque'),
  ('gym', 'gym'), ('gym', 'sports_centre'), ('gym', 'stadium'),
  ('art gallery', 'arts_centre'), ('art gallery', 'gallery'),
  ('thrift shop', 'shop'), ('thrift shop', 'clothes'),
  ('car free day', 'park'), ('car free day', 'street'),
  ('hotel', 'hotel'),
  ('rumah', 'residential'),
  ('kost', 'residential')),
archetype_preset(archetype, prefix, position) AS (VALUES
  ('Active', 'active', 1), ('Creative', 'creative', 2), ('Healing', 'active', 3), ('Intellectual', 'intel', 4),
  ('Religius', 'relig', 5), ('Social Butterfly', 'social', 6), ('Sporty', 'sporty', 7), ('Techie', 'techie', 8)),
affinity(archetype, kategori) AS (VALUES
  ('Active', 'park'), ('Active', 'playground'), ('Active', 'recreation_ground'),
  ('Creative', 'arts_centre'), ('Creative', 'gallery'), ('Creative', 'museum'), ('Creative', 'cafe'),
  ('Healing', 'park'), ('Healing', 'garden'), ('Healing', 'river_bank'), ('Healing', 'viewpoint'),
  ('Intellectual', 'library'), ('Intellectual', 'university'), ('Intellectual', 'book_store'), ('Intellectual', 'school'),
  ('Religius', 'place_of_worship'), ('Religius', 'mosque'),
  ('Social Butterfly', 'cafe'), ('Social Butterfly', 'food_court'), ('Social Butterfly', 'restaurant'),
  ('Social Butterfly', 'fast_food'),
  ('Sporty', 'gym'), ('Sporty', 'park'), ('Sporty', 'stadium'), ('Sporty', 'sports_centre'),
  ('Techie', 'electronics'), ('Techie', 'computer_shop'), ('Techie', 'cafe'), ('Techie', 'coworking_space')),
indoor(kategori) AS (VALUES ('mall'), ('cafe'), ('library'), ('museum'), ('book_store'), ('restaurant'), ('fast_food'),
  ('food_court'), ('shop'), ('electronics'), ('clothes'), ('gym'), ('mosque'), ('place_of_worship')),
day_names(idx, day_category) AS (VALUES (1, 'Senin'), (2, 'Selasa'), (3, 'Rabu'), (4, 'Kamis'), (5, 'Jumat'),
  (6, 'Sabtu'), (7, 'Minggu')),
rules_typed AS (
  SELECT row_number() OVER () AS rid, day_category,
         TRY_CAST(round(TRY_CAST(regexp_replace(start_hour, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS start_hour,
         TRY_CAST(round(TRY_CAST(regexp_replace(end_hour, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) AS end_hour,
         phase_name, status_kampus, status_sosial, rekomendasi_prioritas,
         coalesce(list_filter(list_transform(string_split(rekomendasi_prioritas, ','),
             lambda x: lower(regexp_replace(replace(x, '"', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))),
             lambda x: x <> ''), []::VARCHAR[]) AS labels
  FROM time_rules),
rule_categories AS (
  SELECT r.rid, list_sort(list_distinct(list(d.kategori))) AS categories
  FROM rules_typed r, unnest(r.labels) AS u(label) JOIN label_dictionary d ON d.label = u.label
  GROUP BY r.rid),
rules_clean AS (
  SELECT r.*, coalesce(c.categories, []::VARCHAR[]) AS categories
  FROM rules_typed r LEFT JOIN rule_categories c USING (rid)
  WHERE r.start_hour IS NOT NULL AND r.end_hour IS NOT NULL),
holidays_clean AS (
  SELECT CAST(TRY_STRPTIME(t, '%Y-%m-%d') AS DATE) AS date, name
  FROM (SELECT regexp_replace(date, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS t, name FROM holiday_calendar)
  WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(t, '%Y-%m-%d') IS NOT NULL),
holiday_dates AS (SELECT date, min(name) AS holiday_name FROM holidays_clean GROUP BY date),
week_grid AS (
  SELECT d.day_category, h.hour
  FROM day_names d, (SELECT range::INTEGER AS hour FROM range(24)) h),
grid_matches AS (
  SELECT g.day_category, g.hour, r.start_hour, r.end_hour, r.phase_name, r.rekomendasi_prioritas, r.categories,
         count(r.rid) OVER (PARTITION BY g.day_category, g.hour) AS matching,
         row_number() OVER (PARTITION BY g.day_category, g.hour
                            ORDER BY r.start_hour, r.end_hour, r.rekomendasi_prioritas) AS pick
  FROM week_grid g LEFT JOIN rules_clean r
    ON r.day_category = g.day_category AND r.start_hour <= g.hour AND g.hour < r.end_hour),
rule_cells AS (
  SELECT day_category, hour, matching, start_hour, end_hour, phase_name, rekomendasi_prioritas,
         coalesce(categories, []::VARCHAR[]) AS categories
  FROM grid_matches WHERE pick = 1),
requests_once AS (
  SELECT request_id, any_value(requested_at) AS requested_at, any_value(archetype) AS archetype
  FROM dashboard_requests GROUP BY request_id),
places_clean AS (
  SELECT tags['name'] AS nama_tempat,
         coalesce(nullif(tags['amenity'], ''), nullif(tags['leisure'], ''), nullif(tags['shop'], ''),
                  nullif(tags['tourism'], ''), nullif(tags['building'], ''), 'other') AS kategori,
         coalesce(nullif(lat, 0), nullif(center.lat, 0)) AS lat,
         coalesce(nullif(lon, 0), nullif(center.lon, 0)) AS lon
  FROM osm_elements
  WHERE tags IS NOT NULL AND tags['name'] IS NOT NULL AND tags['name'] <> ''
    AND coalesce(nullif(lat, 0), nullif(center.lat, 0)) IS NOT NULL
    AND coalesce(nullif(lon, 0), nullif(center.lon, 0)) IS NOT NULL),
places_scored AS (
  SELECT kategori, nama_tempat, lat, lon, count(*) AS score FROM places_clean GROUP BY ALL),
gold_locations AS (
  SELECT * FROM places_scored ORDER BY score DESC, kategori, nama_tempat, lat, lon LIMIT 300),
fallback_pool AS (
  SELECT row_number() OVER (ORDER BY score DESC, kategori, nama_tempat, lat, lon) AS pool_rank, *
  FROM (SELECT * FROM gold_locations ORDER BY score DESC, kategori, nama_tempat, lat, lon LIMIT 20)),
survey_bytes AS (
  SELECT file_name, line_no, line, try(decode(line)) AS utf8_text FROM survey_lines),
survey_files AS (
  SELECT file_name, bool_and(utf8_text IS NOT NULL) AS is_utf8 FROM survey_bytes GROUP BY file_name),
survey_decoded AS (
  SELECT b.file_name, b.line_no, CASE WHEN f.is_utf8 THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
         CASE WHEN f.is_utf8 THEN b.utf8_text
              ELSE array_to_string(list_transform(range(octet_length(b.line)),
                     lambda i: chr(('0x' || substr(hex(b.line), 2 * i + 1, 2))::INTEGER)), '') END AS text
  FROM survey_bytes b JOIN survey_files f USING (file_name)),
survey_stripped AS (
  SELECT file_name, line_no, regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS s
  FROM survey_decoded),
survey_unwrapped AS (
  SELECT file_name, line_no,
         CASE WHEN s = '"' THEN ''
              WHEN starts_with(s, '"') AND ends_with(s, '"') THEN replace(regexp_extract(s, '(?s)^"(.*)"$', 1), '""', '"')
              ELSE s END AS text
  FROM survey_stripped),
survey_split AS (
  SELECT file_name, line_no, text,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"')
                     THEN replace(regexp_extract(f, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
                     ELSE f END) AS fields
  FROM survey_unwrapped),
survey_header AS (
  SELECT file_name, line_no AS header_line_no,
         list_transform(fields, lambda f: replace(regexp_replace(lower(f), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), ' ', '_')) AS names
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k
        FROM survey_split WHERE text <> '') WHERE k = 1),
survey_records AS (
  SELECT s.file_name, s.line_no, h.names,
         list_transform(range(len(h.names)), lambda i: CASE WHEN s.fields[i + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
             '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             THEN NULL ELSE s.fields[i + 1] END) AS vals
  FROM survey_split s JOIN survey_header h USING (file_name)
  WHERE s.line_no > h.header_line_no AND s.text <> ''),
survey_clean AS (
  SELECT r.file_name, r.line_no, p.archetype,
         r.vals[list_position(r.names, 'timestamp')] AS timestamp,
         r.vals[list_position(r.names, 'gender')] AS gender,
         r.vals[list_position(r.names, p.prefix || '_fisik_cowo')] AS ciri_fisik,
         r.vals[list_position(r.names, p.prefix || '_lokasi')] AS habitat
  FROM survey_records r CROSS JOIN archetype_preset p
  WHERE list_position(r.names, p.prefix || '_fisik_cowo') IS NOT NULL
    AND r.vals[list_position(r.names, p.prefix || '_fisik_cowo')] IS NOT NULL),
gold_features AS (SELECT archetype, count(*) AS jumlah FROM survey_clean GROUP BY archetype),
missing_segments AS (
  SELECT archetype, position FROM archetype_preset WHERE archetype NOT IN (SELECT archetype FROM gold_features)),
readings_parsed AS (
  SELECT reading_id, any_value(fetched_at) AS fetched_at, any_value(http_status) AS http_status,
         any_value(payload) AS payload
  FROM weather_readings GROUP BY reading_id),
readings_usable AS (
  SELECT *, CASE WHEN coalesce(http_status = 200 AND json_valid(payload), false)
                 THEN json_exists(payload, '$.weather[0].main') AND json_exists(payload, '$.weather[0].description')
                      AND json_exists(payload, '$.main.temp')
                 ELSE false END AS usable
  FROM readings_parsed),
readings_triple AS (
  SELECT reading_id, fetched_at, http_status, usable,
         CASE WHEN usable THEN json_extract_string(payload, '$.weather[0].main') ELSE 'Clouds' END AS main,
         CASE WHEN usable THEN TRY_CAST(json_extract_string(payload, '$.main.temp') AS DOUBLE) ELSE 29.5 END AS temp,
         CASE WHEN usable THEN json_extract_string(payload, '$.weather[0].description') ELSE 'berawan (default)' END AS description
  FROM readings_usable),
instant_context AS (
  SELECT lt.local_date, lt.local_hour,
         CASE WHEN hd.date IS NOT NULL THEN 'Minggu' ELSE dn.day_category END AS day_category
  FROM (SELECT CAST(make_timestamp(epoch_us($instant) + 28800000000) AS DATE) AS local_date,
               CAST(hour(make_timestamp(epoch_us($instant) + 28800000000)) AS INTEGER) AS local_hour) lt
  JOIN day_names dn ON dn.idx = isodow(lt.local_date)
  LEFT JOIN holiday_dates hd ON hd.date = lt.local_date),
instant_allowed AS (
  SELECT DISTINCT unnest(c.categories) AS kategori
  FROM instant_context x JOIN rule_cells c ON c.day_category = x.day_category AND c.hour = x.local_hour),
instant_weather AS (
  SELECT coalesce(max_by(main, (fetched_at, reading_id)), 'Clouds') AS main,
         CASE WHEN count(*) = 0 THEN 29.5 ELSE max_by(temp, (fetched_at, reading_id)) END AS temp,
         coalesce(max_by(description, (fetched_at, reading_id)), 'berawan (default)') AS description
  FROM (SELECT r.* FROM weather_readings w JOIN readings_triple r USING (reading_id) WHERE w.fetched_at <= $instant)),
candidates AS (
  SELECT f.archetype, g.nama_tempat, g.lat, g.lon, g.kategori, g.score, 'Personalized' AS metode
  FROM gold_features f JOIN affinity a USING (archetype) JOIN gold_locations g ON g.kategori = a.kategori
  WHERE g.kategori IN (SELECT kategori FROM instant_allowed)
  UNION ALL
  SELECT m.archetype, p.nama_tempat, p.lat, p.lon, p.kategori, p.score, 'Global Top (Fallback)'
  FROM missing_segments m CROSS JOIN fallback_pool p),
top10 AS (
  SELECT c.*, row_number() OVER (PARTITION BY archetype ORDER BY score DESC,
           md5(concat_ws('|', '$seed', archetype, kategori, nama_tempat, CAST(round(lat * 1e7) AS BIGINT)::VARCHAR,
                         CAST(round(lon * 1e7) AS BIGINT)::VARCHAR))) AS rank_urutan
  FROM candidates c),
recommend_top10 AS (
  SELECT t.archetype, t.nama_tempat, t.lat, t.lon, t.kategori, t.score, t.metode,
         CASE WHEN contains(w.main, 'Rain') AND t.kategori NOT IN (SELECT kategori FROM indoor)
              THEN 'Strategi : Cuaca hujan. Bawa payung atau cari opsi indoor.'
              ELSE 'Strategi : Cuaca mendukung. Segera meluncur!' END AS pesan_strategi,
         CASE WHEN contains(w.main, 'Rain') AND t.kategori NOT IN (SELECT kategori FROM indoor)
              THEN '#9d174d' ELSE '#f9a8d4' END AS warna_border,
         t.rank_urutan
  FROM top10 t CROSS JOIN instant_weather w
  WHERE t.rank_urutan <= 10),
options AS (
  SELECT archetype, CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS position
  FROM (SELECT archetype, position FROM archetype_preset
        WHERE archetype IN (SELECT archetype FROM recommend_top10 WHERE archetype <> 'Global')
        UNION ALL
        SELECT archetype, position FROM archetype_preset
        WHERE NOT EXISTS (SELECT 1 FROM recommend_top10 WHERE archetype IN (SELECT archetype FROM archetype_preset)
                                                          AND archetype <> 'Global'))),
selection AS (
  SELECT q.request_id, q.archetype AS requested,
         CASE WHEN coalesce(q.archetype, 'Sporty') IN (SELECT archetype FROM options) THEN coalesce(q.archetype, 'Sporty')
              ELSE (SELECT archetype FROM options WHERE position = 1) END AS selected
  FROM requests_once q),
lookup AS (
  SELECT s.request_id, s.selected, false AS is_fallback, r.*
  FROM selection s JOIN recommend_top10 r ON r.archetype = s.selected
  UNION ALL
  SELECT s.request_id, s.selected, true AS is_fallback, r.*
  FROM selection s JOIN recommend_top10 r ON r.archetype = 'Global'
  WHERE NOT EXISTS (SELECT 1 FROM recommend_top10 x WHERE x.archetype = s.selected)),
served AS (
  SELECT request_id, selected AS selected_archetype, CAST(position AS INTEGER) AS position,
         CASE WHEN position = 1 THEN 'hero' ELSE 'alternative' END AS role, is_fallback, nama_tempat, kategori, lat, lon,
         rank_urutan, pesan_strategi, warna_border,
         'https://www.google.com/maps?q=' || printf('%.7f', lat) || ',' || printf('%.7f', lon) AS maps_url,
         nama_tempat || ' (' || kategori || ')' AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                     ORDER BY md5(concat_ws('|', '$seed', CAST(request_id AS VARCHAR),
                                                            CAST(rank_urutan AS VARCHAR))), rank_urutan) AS position
        FROM lookup)
  WHERE position <= 5),
rule_groups AS (
  SELECT row_number() OVER () AS gid, *
  FROM (SELECT DISTINCT day_category, start_hour, end_hour, rekomendasi_prioritas, categories FROM rules_clean
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, []::VARCHAR[])),
category_sets AS (
  SELECT DISTINCT categories FROM rule_groups
  UNION SELECT coalesce(categories, []::VARCHAR[]) FROM rule_cells),
set_top10 AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY categories, archetype ORDER BY score DESC,
             md5(concat_ws('|', '$seed', archetype, kategori, nama_tempat, CAST(round(lat * 1e7) AS BIGINT)::VARCHAR,
                           CAST(round(lon * 1e7) AS BIGINT)::VARCHAR))) AS rank_urutan
    FROM (SELECT s.categories, f.archetype, g.nama_tempat, g.lat, g.lon, g.kategori, g.score, 'Personalized' AS metode
          FROM category_sets s, gold_features f JOIN affinity a USING (archetype)
               JOIN gold_locations g ON g.kategori = a.kategori
          WHERE list_contains(s.categories, g.kategori)
          UNION ALL
          SELECT s.categories, m.archetype, p.nama_tempat, p.lat, p.lon, p.kategori, p.score, 'Global Top (Fallback)'
          FROM category_sets s, missing_segments m, fallback_pool p) c)
  WHERE rank_urutan <= 10),
readings_once AS (
  SELECT reading_id, fetched_at FROM readings_parsed)

