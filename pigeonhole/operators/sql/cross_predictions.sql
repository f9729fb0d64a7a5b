-- Gives: folds, and predictions by the model of each fold for all other folds.
{{stored_bags}},
folds AS (SELECT range::INT AS model FROM range(11)),
training AS (SELECT fold AS model, doc, label FROM stored WHERE is_labelled),
testing AS (SELECT model, doc FROM stored JOIN folds ON fold <> model WHERE is_labelled),
{{standard_settings}},
{{predictions}}
