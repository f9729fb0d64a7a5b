WITH
{{stored_bags}},
settings AS (
    SELECT model::DECIMAL(4, 2) AS model, 10 AS last_fold, 'full' AS kind, model::DOUBLE AS a,
        'collection' AS weighting, false AS weighted_scoring
    FROM unnest([0.01, 0.1, 1, 10]) AS smoothings(model)
),
{{held_out_outcomes}}
SELECT model AS smoothing, correct, total, accuracy,
    row_number() OVER (ORDER BY correct DESC, model DESC) = 1 AS is_best
FROM outcomes
