-- Needs: what models needs, and testing (model, doc). Gives: scores, predictions.
{{models}},
known AS (
    SELECT model, doc, term, a, if(
        weighted_scoring AND weighting <> 'none',
        rarity * occurrences * occurrences / bag_length,
        occurrences
    ) AS amount
    FROM testing JOIN settings USING (model) JOIN bags USING (kind, doc)
    JOIN model_terms USING (model, term)
),
scores AS (
    SELECT model, doc, label, log_prior + coalesce(likelihood, 0) AS score
    FROM testing JOIN labels USING (model)
    LEFT JOIN (
        SELECT model, doc, label,
            fsum(amount * ln((coalesce(weight_sum, 0) + a) / divisor)) AS likelihood
        FROM known JOIN labels USING (model) LEFT JOIN label_terms USING (model, label, term)
        GROUP BY ALL
    ) USING (model, doc, label)
),
winners AS (
    SELECT model, doc, min(label) AS predicted, arg_min(score, label) AS best
    FROM (SELECT * FROM scores QUALIFY score >= max(score) OVER (PARTITION BY model, doc) - 1e-9)
    GROUP BY ALL
),
predictions AS (
    SELECT * FROM testing JOIN records USING (doc)
    LEFT JOIN (
        SELECT model, doc, predicted, best AS score, 1 / sum(exp(scores.score - best)) AS confidence
        FROM winners JOIN scores USING (model, doc) GROUP BY model, doc, predicted, best
    ) USING (model, doc)
)
