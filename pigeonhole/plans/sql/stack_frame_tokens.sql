WITH docs AS (SELECT record_id AS doc, * FROM issues),
{{plain_texts}},
{{frames}}
SELECT doc AS record_id, field AS source_field, frame_position, token FROM frames
