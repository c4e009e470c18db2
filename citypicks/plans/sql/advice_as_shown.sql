WITH $common,
asked AS (
  SELECT DISTINCT request_id, requested_at, time_bucket(INTERVAL 30 MINUTE, requested_at) AS refreshed_at FROM dashboard_requests),
landed AS (SELECT reading_id, min(landed_at) AS landed_at FROM weather_readings GROUP BY reading_id),
readings AS (SELECT t.*, {'f': fetched_at, 'r': reading_id} AS at, landed_at FROM readings_triple t JOIN landed USING (reading_id)),
refreshes AS (
  SELECT a.refreshed_at,
         arg_max(r.main, r.at) FILTER (r.landed_at <= a.refreshed_at) AS shown_main,
         arg_max(r.usable, r.at) FILTER (r.landed_at <= a.refreshed_at) AS shown_usable,
         arg_max(r.main, r.at) FILTER (r.usable) AS known_main
  FROM (SELECT DISTINCT refreshed_at FROM asked) a LEFT JOIN readings r ON r.fetched_at <= a.refreshed_at GROUP BY 1),
usable AS (
  SELECT fetched_at, arg_max(main, reading_id) AS main FROM readings WHERE usable GROUP BY fetched_at),
advice AS (
  SELECT a.request_id, a.requested_at, a.refreshed_at, coalesce(f.shown_main, 'Clouds') AS shown_main, u.main AS actual_main,
         f.shown_usable, f.known_main
  FROM asked a ASOF JOIN usable u ON a.requested_at >= u.fetched_at JOIN refreshes f ON f.refreshed_at = a.refreshed_at)
SELECT request_id, requested_at, refreshed_at, shown_main, actual_main,
       CASE WHEN NOT shown_usable THEN 'error'
            WHEN contains(known_main, 'Rain') = contains(actual_main, 'Rain') THEN 'late' ELSE 'refresh' END AS cause
FROM advice WHERE contains(shown_main, 'Rain') <> contains(actual_main, 'Rain')
