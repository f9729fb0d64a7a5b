WITH
{{stored_bags}},
{{subsystem_training}},
{{models}}
SELECT label, term, weight_sum, ln((weight_sum + 1) / divisor) AS log_likelihood, log_prior
FROM label_terms JOIN labels USING (label)
