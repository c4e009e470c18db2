WITH $common
SELECT reading_id, fetched_at, http_status, usable, main, temp, description FROM readings_triple
