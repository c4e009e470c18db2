WITH $common
SELECT request_id, archetype, rank_urutan, is_fallback FROM lookup
