WITH $common,
chosen AS (
  SELECT q.request_id, q.requested_at,
         (SELECT w.reading_id FROM weather_readings w WHERE w.fetched_at <= q.requested_at
          ORDER BY w.fetched_at DESC, w.reading_id DESC LIMIT 1) AS reading_id
  FROM requests_once q)
SELECT c.request_id, c.requested_at, c.reading_id,
       coalesce(t.main, 'Clouds') AS main, CASE WHEN t.reading_id IS NULL THEN 29.5 ELSE t.temp END AS temp,
       coalesce(t.description, 'berawan (default)') AS description,
       (coalesce(t.main, 'Clouds') = 'Clouds' AND coalesce(CASE WHEN t.reading_id IS NULL THEN 29.5 ELSE t.temp END, -1e308) = 29.5
        AND coalesce(t.description, 'berawan (default)') = 'berawan (default)') AS is_default
FROM chosen c LEFT JOIN readings_triple t ON t.reading_id = c.reading_id
