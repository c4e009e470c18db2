WITH $common,
per_row AS (
  SELECT CAST(make_timestamp(epoch_us(w.fetched_at)) AS DATE) AS fetch_date, w.reading_id, u.usable,
         w.http_status <> 200 AS error, epoch_us(w.landed_at) - epoch_us(w.fetched_at) > 3600000000 AS late
  FROM weather_readings w JOIN readings_usable u USING (reading_id))
SELECT fetch_date, count(*) AS responses, count(DISTINCT reading_id) AS readings,
       count(DISTINCT CASE WHEN usable THEN reading_id END) AS usable,
       count(DISTINCT CASE WHEN error THEN reading_id END) AS errors,
       count(DISTINCT CASE WHEN late THEN reading_id END) AS late
FROM per_row GROUP BY fetch_date
