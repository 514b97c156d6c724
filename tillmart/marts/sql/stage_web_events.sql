-- uses: typed_web_events
SELECT * EXCLUDE (_file_name, _file_row_number) FROM typed_web_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
