WITH $common
SELECT archetype, CAST(position AS INTEGER) AS position FROM missing_segments
