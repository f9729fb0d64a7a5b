-- Needs: training. Gives: settings, the same for every model.
settings AS (
    SELECT DISTINCT model, 'full' AS kind, 1::DOUBLE AS a, 'collection' AS weighting,
        false AS weighted_scoring
    FROM training
)
