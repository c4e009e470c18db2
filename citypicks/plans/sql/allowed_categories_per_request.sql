WITH $common,
req AS (
  SELECT request_id, CAST(make_timestamp(epoch_us(requested_at) + 28800000000) AS DATE) AS local_date,
         CAST(hour(make_timestamp(epoch_us(requested_at) + 28800000000)) AS INTEGER) AS local_hour
  FROM requests_once),
ctx AS (
  SELECT r.*, CASE WHEN hd.date IS NOT NULL THEN 'Minggu' ELSE dn.day_category END AS day_category, hd.holiday_name
  FROM req r JOIN day_names dn ON dn.idx = isodow(r.local_date) LEFT JOIN holiday_dates hd ON hd.date = r.local_date)
SELECT x.request_id, x.local_date, x.local_hour, x.day_category, x.holiday_name,
       c.start_hour AS rule_start, c.end_hour AS rule_end, coalesce(c.categories, []::VARCHAR[]) AS categories
FROM ctx x LEFT JOIN rule_cells c ON c.day_category = x.day_category AND c.hour = x.local_hour
