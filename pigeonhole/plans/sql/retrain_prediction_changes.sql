WITH
{{records}},
{{survivors}},
docs AS (SELECT * FROM records),
{{issue_bags}},
training AS (
    SELECT 'old' AS model, doc, label FROM stored WHERE is_labelled
    UNION ALL
    SELECT 'new', doc, label FROM survivors WHERE is_labelled
),
testing AS (SELECT unnest(['old', 'new']) AS model, doc FROM survivors WHERE NOT is_labelled),
{{standard_settings}},
{{predictions}}
SELECT o.project, o.issue_number, o.predicted AS old_predicted, n.predicted AS new_predicted,
    o.confidence AS old_confidence, n.confidence AS new_confidence
FROM predictions AS o JOIN predictions AS n USING (doc)
WHERE o.model = 'old' AND n.model = 'new' AND o.predicted IS DISTINCT FROM n.predicted
