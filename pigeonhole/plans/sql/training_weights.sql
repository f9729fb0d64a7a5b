WITH
{{stored_bags}}
SELECT record_id, term, label, occurrences,
    (sum(occurrences) OVER (PARTITION BY term))::BIGINT AS ctf,
    occurrences * occurrences * n / (ctf * bag_length) AS weight
FROM (SELECT *, count(*) OVER () AS n FROM stored WHERE is_labelled) JOIN bags USING (doc)
