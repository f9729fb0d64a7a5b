WITH
{{stored_bags}},
training AS (
    SELECT 0 AS model, doc, issue_type.name AS label FROM stored WHERE issue_type.name <> 'NoType'
),
testing AS (SELECT 0 AS model, doc FROM stored ANTI JOIN training USING (doc)),
{{standard_settings}},
{{predictions}}
SELECT record_id, predicted AS predicted_type, score, confidence FROM predictions
