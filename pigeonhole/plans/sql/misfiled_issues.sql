WITH
{{other_fold_predictions}}
SELECT record_id, display_id, label, predicted, confidence, p.score - own.score AS score_gap
FROM predictions AS p LEFT JOIN scores AS own USING (model, doc, label)
WHERE predicted NOT IN (label, 'NoSubsystem') AND confidence >= 0.99
