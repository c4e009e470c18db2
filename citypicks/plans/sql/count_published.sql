WITH $common
SELECT count(*) AS published, count(DISTINCT archetype) AS archetypes,
       count(*) FILTER (WHERE metode = 'Global Top (Fallback)') AS fallback_rows
FROM recommend_top10
