-- Gives: predictions for each labelled issue by the model of all other folds.
{{stored_bags}},
training AS (
    SELECT range AS model, doc, label FROM stored JOIN range(11) ON fold <> range WHERE is_labelled
),
testing AS (SELECT fold AS model, doc FROM stored WHERE is_labelled),
{{standard_settings}},
{{predictions}}
