WITH
{{stored_bags}},
dated AS (
    SELECT doc, label, year(epoch_ms(created))::INT AS filed
    FROM stored WHERE is_labelled AND created > 0 AND created < 253402300800000
),
training AS (
    SELECT model, doc, label
    FROM dated JOIN (SELECT DISTINCT filed AS model FROM dated) ON filed < model
),
testing AS (SELECT filed AS model, doc FROM dated WHERE filed > (SELECT min(filed) FROM dated)),
{{standard_settings}},
{{predictions}}
SELECT model AS test_year, train_issues,
    count(*) FILTER (predicted = label) AS correct,
    count(*) AS total,
    count(*) FILTER (log_prior IS NULL) AS unseen_label_issues,
    correct / total AS accuracy
FROM predictions LEFT JOIN labels USING (model, label)
JOIN (SELECT model, count(*) AS train_issues FROM training GROUP BY ALL) USING (model)
GROUP BY model, train_issues
