WITH $common,
ordered AS (
  SELECT reading_id, fetched_at, contains(main, 'Rain') AS rain,
         count(*) FILTER (NOT contains(main, 'Rain')) OVER w AS spell,
         first_value(CASE WHEN NOT contains(main, 'Rain') THEN fetched_at END IGNORE NULLS)
           OVER (ORDER BY fetched_at, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_dry
  FROM readings_triple WHERE usable WINDOW w AS (ORDER BY fetched_at, reading_id))
SELECT arg_min(reading_id, {'f': fetched_at, 'r': reading_id}) AS first_reading_id, min(fetched_at) AS started_at,
       min(next_dry) AS ended_at, count(*) AS readings
FROM ordered WHERE rain GROUP BY spell
