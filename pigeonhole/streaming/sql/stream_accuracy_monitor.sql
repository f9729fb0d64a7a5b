WITH
{{records}},
docs AS (SELECT * FROM records),
{{issue_bags}},
{{subsystem_training}},
testing AS (SELECT 0 AS model, doc, sent_date FROM snapshots WHERE subsystem_id <> 'No Subsystem'),
{{predictions}}
SELECT window_start, count(*) FILTER (predicted = subsystem_id) AS correct, count(*) AS total,
    correct / total AS accuracy
FROM (SELECT *, sent_date - unnest(range(7))::INT AS window_start FROM predictions)
GROUP BY window_start
