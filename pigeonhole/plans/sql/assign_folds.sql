WITH
{{records}}
SELECT record_id, display_id, fold FROM stored WHERE label <> 'No Subsystem'
