WITH
{{records}},
docs AS (SELECT * FROM records),
{{issue_bags}},
{{subsystem_training}},
testing AS (SELECT 0 AS model, doc FROM snapshots WHERE NOT is_labelled),
{{predictions}}
SELECT update_id, display_id, predicted, score, confidence FROM predictions
