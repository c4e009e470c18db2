WITH $common
SELECT archetype, rank_urutan, 'https://www.google.com/maps?q=' || printf('%.7f', lat) || ',' || printf('%.7f', lon) AS maps_url,
       nama_tempat || ' (' || kategori || ')' AS label
FROM recommend_top10
