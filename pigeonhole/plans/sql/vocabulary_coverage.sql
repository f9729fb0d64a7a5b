WITH
{{stored_bags}},
vocabulary AS (
    SELECT DISTINCT term, true AS is_known FROM bags JOIN stored USING (doc) WHERE is_labelled
)
SELECT record_id,
    coalesce(sum(occurrences), 0)::BIGINT AS bag_length,
    coalesce(sum(occurrences) FILTER (is_known), 0)::BIGINT AS known_occurrences,
    count(is_known) AS known_terms,
    count(term) - known_terms AS unknown_terms,
    known_occurrences / sum(occurrences) AS coverage
FROM stored LEFT JOIN bags USING (doc) LEFT JOIN vocabulary USING (term)
WHERE NOT is_labelled
GROUP BY record_id
