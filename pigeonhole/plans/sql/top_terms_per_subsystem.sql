WITH
{{stored_bags}},
{{subsystem_training}},
{{models}},
likelihoods AS (
    SELECT label, term, ctf, weight_sum, ln((coalesce(weight_sum, 0) + 1) / divisor) AS own
    FROM labels JOIN model_terms USING (model) LEFT JOIN label_terms USING (model, label, term)
),
margins AS (
    SELECT *, own - (sum(own) OVER of_term - own) / (count(*) OVER of_term - 1) AS margin
    FROM likelihoods
    WINDOW of_term AS (PARTITION BY term)
    QUALIFY count(*) OVER of_term > 1 AND weight_sum IS NOT NULL
)
SELECT label,
    (row_number() OVER (PARTITION BY label ORDER BY round(margin, 6) DESC, term))::INT AS term_rank,
    term, margin, ctf
FROM margins
QUALIFY term_rank <= 20
