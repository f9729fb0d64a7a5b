WITH
{{stored_bags}},
{{subsystem_training}},
{{models}}
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_id, issue_count, log_prior,
    total_weight, -ln(nullif(divisor, 0)) AS unseen_log_likelihood
FROM labels
