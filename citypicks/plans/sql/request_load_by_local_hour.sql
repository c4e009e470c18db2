WITH $common
SELECT dn.day_category AS weekday,
       CAST(hour(make_timestamp(epoch_us(q.requested_at) + 28800000000)) AS INTEGER) AS local_hour,
       count(*) AS requests, count(DISTINCT d.session_id) AS sessions, count(*) FILTER (WHERE q.archetype IS NULL) AS unselected
FROM requests_once q
JOIN (SELECT request_id, any_value(session_id) AS session_id FROM dashboard_requests GROUP BY request_id) d USING (request_id)
JOIN day_names dn ON dn.idx = isodow(CAST(make_timestamp(epoch_us(q.requested_at) + 28800000000) AS DATE))
GROUP BY ALL
