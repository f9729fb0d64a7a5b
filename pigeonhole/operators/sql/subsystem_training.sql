-- Needs: stored. Gives: training and settings for the model of all labelled issues.
training AS (SELECT 0 AS model, doc, label FROM stored WHERE is_labelled),
{{standard_settings}}
