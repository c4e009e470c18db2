WITH $common
SELECT archetype, CAST(row_number() OVER (ORDER BY archetype) AS INTEGER) AS position
FROM (SELECT DISTINCT archetype FROM recommend_top10 WHERE archetype <> 'Global')
