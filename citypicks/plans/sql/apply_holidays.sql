WITH $common,
req AS (SELECT request_id, CAST(make_timestamp(epoch_us(requested_at) + 28800000000) AS DATE) AS local_date
        FROM requests_once)
SELECT r.request_id, r.local_date, hd.date IS NOT NULL AS is_holiday,
       CASE WHEN hd.date IS NOT NULL THEN 'Minggu' ELSE dn.day_category END AS day_category, hd.holiday_name
FROM req r JOIN day_names dn ON dn.idx = isodow(r.local_date) LEFT JOIN holiday_dates hd ON hd.date = r.local_date
