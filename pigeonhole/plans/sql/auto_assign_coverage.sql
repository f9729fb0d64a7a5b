WITH
{{other_fold_predictions}},
thresholds AS (SELECT unnest([0, 0.5, 0.9, 0.99, 0.999, 0.9999])::DECIMAL(5, 4) AS threshold)
SELECT threshold, count(doc) AS assigned, count(*) FILTER (predicted = label) AS correct,
    assigned / nullif((SELECT count(*) FROM testing), 0) AS coverage,
    correct / nullif(assigned, 0) AS accuracy
FROM thresholds LEFT JOIN predictions ON round(confidence, 9) >= threshold
GROUP BY threshold
