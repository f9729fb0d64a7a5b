-- Needs: bags, training (model, doc, label), settings. Gives: model_terms, label_terms, labels.
training_terms AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY model) AS n FROM training)
    JOIN settings USING (model) JOIN bags USING (kind, doc)
),
model_terms AS (
    SELECT model, term, sum(occurrences)::BIGINT AS ctf,
        any_value(n) / sum(if(weighting = 'document', 1, occurrences)) AS rarity
    FROM training_terms GROUP BY model, term
),
label_terms AS (
    SELECT model, label, term, sum(
        if(weighting = 'none', occurrences, rarity * occurrences * occurrences / bag_length)
    ) AS weight_sum
    FROM training_terms JOIN model_terms USING (model, term)
    GROUP BY model, label, term
),
labels AS (
    SELECT model, label, issue_count,
        coalesce(terms, 0) AS term_count,
        coalesce(weights, 0) AS total_weight,
        coalesce(v, 0) AS vocabulary_size,
        total_weight + a * vocabulary_size AS divisor,
        ln((issue_count + a) / sum(issue_count + a) OVER (PARTITION BY model)) AS log_prior
    FROM (SELECT model, label, count(*) AS issue_count FROM training GROUP BY ALL)
    JOIN settings USING (model)
    LEFT JOIN (SELECT model, count(*) AS v FROM model_terms GROUP BY ALL) USING (model)
    LEFT JOIN (
        SELECT model, label, count(*) AS terms, sum(weight_sum) AS weights
        FROM label_terms GROUP BY ALL
    ) USING (model, label)
)
