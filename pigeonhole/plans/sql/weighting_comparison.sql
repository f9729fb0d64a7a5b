WITH
{{stored_bags}},
settings AS (
    SELECT range AS model, 10 AS last_fold, 'full' AS kind, 1::DOUBLE AS a,
        ['collection', 'document', 'none'][range // 2 + 1] AS weighting,
        range % 2 = 1 AS weighted_scoring
    FROM range(6)
),
{{held_out_outcomes}}
SELECT weighting, weighted_scoring, correct, total, accuracy FROM outcomes
