WITH
{{stored_bags}},
settings AS (
    SELECT range::INT AS model, range AS last_fold, 'full' AS kind, 1::DOUBLE AS a,
        'collection' AS weighting, false AS weighted_scoring
    FROM range(1, 11)
),
{{held_out_outcomes}}
SELECT model AS train_folds, train_issues, vocabulary_size, correct, total, accuracy FROM outcomes
