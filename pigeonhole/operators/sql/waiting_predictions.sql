-- Gives: predictions for the unlabelled issues by the model of all labelled ones.
{{stored_bags}},
{{subsystem_training}},
testing AS (SELECT 0 AS model, doc FROM stored WHERE NOT is_labelled),
{{predictions}}
