WITH $common,
asked AS (
  SELECT CASE WHEN h.date IS NULL THEN dn.day_category ELSE 'Minggu' END AS day_category,
         CAST(hour(make_timestamp(epoch_us(q.requested_at) + 28800000000)) AS INTEGER) AS hour,
         coalesce(q.archetype, 'Sporty') AS archetype, count(*) AS requests
  FROM requests_once q
  JOIN day_names dn ON dn.idx = isodow(CAST(make_timestamp(epoch_us(q.requested_at) + 28800000000) AS DATE))
  LEFT JOIN holiday_dates h ON h.date = CAST(make_timestamp(epoch_us(q.requested_at) + 28800000000) AS DATE)
  GROUP BY ALL),
cells AS (
  SELECT c.day_category, c.hour, c.matching, p.archetype, f.archetype IS NOT NULL AS surveyed,
         list_filter(c.categories, lambda k: list_contains(p.liked, k)) AS open_liked
  FROM rule_cells c CROSS JOIN (SELECT archetype, list(kategori) AS liked FROM affinity GROUP BY archetype) p
  LEFT JOIN gold_features f ON f.archetype = p.archetype),
reasons AS (
  SELECT *, CASE
      WHEN NOT surveyed THEN CASE WHEN NOT EXISTS (SELECT 1 FROM places_clean) THEN 'no place' END
      WHEN list_has_any(open_liked, (SELECT coalesce(list(DISTINCT kategori), []) FROM gold_locations)) THEN NULL
      WHEN matching = 0 THEN 'no rule'
      WHEN len(open_liked) = 0 THEN 'closed'
      WHEN NOT list_has_any(open_liked, (SELECT coalesce(list(DISTINCT kategori), []) FROM places_clean)) THEN 'no place'
      ELSE 'low score' END AS reason
  FROM cells)
SELECT r.day_category, r.hour, r.archetype, r.reason, coalesce(a.requests, 0) AS requests
FROM reasons r LEFT JOIN asked a USING (day_category, hour, archetype) WHERE r.reason IS NOT NULL
