WITH $common,
answers AS (
  SELECT row_number() OVER () AS id, archetype, lower(regexp_replace(habitat, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS habitat
  FROM survey_clean WHERE habitat IS NOT NULL),
given AS (
  SELECT DISTINCT a.id, a.archetype, d.kategori
  FROM answers a JOIN label_dictionary d ON starts_with(a.habitat, d.label)
    AND NOT regexp_matches(substr(a.habitat, length(d.label) + 1, 1), '^[\pL\pN]')),
counts AS (SELECT archetype, kategori, count(*) AS answers FROM given GROUP BY ALL),
pairs AS (
  SELECT coalesce(c.archetype, a.archetype) AS archetype, coalesce(c.kategori, a.kategori) AS kategori,
         a.archetype IS NOT NULL AS preset, coalesce(c.answers, 0) AS answers
  FROM counts c FULL JOIN affinity a ON a.archetype = c.archetype AND a.kategori = c.kategori)
SELECT p.archetype, p.kategori, p.preset, p.answers, p.answers / t.n AS share,
       p.answers / t.n / (o.n / (SELECT count(*) FROM answers)) AS lift
FROM pairs p LEFT JOIN (SELECT archetype, count(*) AS n FROM answers GROUP BY archetype) t ON t.archetype = p.archetype
LEFT JOIN (SELECT kategori, sum(answers) AS n FROM counts GROUP BY kategori) o ON o.kategori = p.kategori
