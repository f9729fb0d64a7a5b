WITH
{{records}},
{{latest_snapshots}},
docs AS (SELECT * FROM records),
{{issue_bags}},
{{subsystem_training}},
testing AS (
    SELECT 0 AS model, doc FROM latest_snapshots ANTI JOIN stored USING (project, issue_number)
    WHERE subsystem_id <> 'No Subsystem'
),
{{predictions}}
SELECT count(*) FILTER (predicted = subsystem_id) AS correct, count(*) - correct AS wrong,
    count(*) AS total, correct / nullif(total, 0) AS accuracy
FROM predictions
