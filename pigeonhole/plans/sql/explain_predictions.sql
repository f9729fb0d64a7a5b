WITH
{{waiting_predictions}},
{{suggestions}},
contributions AS (
    SELECT doc, term,
        arg_min(label, suggestion_rank) AS predicted,
        arg_max(label, suggestion_rank) AS runner_up,
        sum(if(suggestion_rank = 1, amount, -amount) * ln((coalesce(weight_sum, 0) + 1) / divisor))
            AS contribution
    FROM known JOIN suggestions USING (doc) JOIN labels USING (label)
    LEFT JOIN label_terms USING (label, term)
    WHERE suggestion_rank <= 2
    GROUP BY doc, term
    HAVING count(*) = 2
)
SELECT record_id,
    (row_number() OVER (PARTITION BY doc ORDER BY round(contribution, 6) DESC, term))::INT
        AS term_rank,
    predicted, runner_up, term, contribution
FROM contributions JOIN stored USING (doc)
WHERE round(contribution, 6) > 0
QUALIFY term_rank <= 5
