WITH
{{other_fold_predictions}}
SELECT record_id, fold, label, predicted, confidence,
    coalesce(predicted = label, false) AS is_correct
FROM predictions
