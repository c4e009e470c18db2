WITH $common
SELECT request_id, CAST(make_timestamp(epoch_us(requested_at) + 28800000000) AS DATE) AS local_date,
       CAST(hour(make_timestamp(epoch_us(requested_at) + 28800000000)) AS INTEGER) AS local_hour,
       dn.day_category AS weekday
FROM requests_once
JOIN day_names dn ON dn.idx = isodow(CAST(make_timestamp(epoch_us(requested_at) + 28800000000) AS DATE))
