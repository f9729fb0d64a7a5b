WITH
{{waiting_predictions}}
SELECT record_id, display_id, predicted, score, confidence FROM predictions
