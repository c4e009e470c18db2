WITH $common
SELECT request_id, requested, selected FROM selection
