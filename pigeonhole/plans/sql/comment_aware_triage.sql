WITH
{{records}},
docs AS (SELECT * FROM stored),
discussion AS (
    SELECT doc, 'comment ' || place AS field, c.text
    FROM (SELECT doc, unnest(comments) AS c, generate_subscripts(comments, 1) AS place FROM docs)
    WHERE c.deleted IS NOT TRUE AND c.text IS NOT NULL
),
texts AS (
    {{issue_texts}}
    UNION ALL
    SELECT 'full', doc, true, field, text, 1, true, 2 FROM discussion
),
{{bags}},
{{subsystem_training}},
testing AS (SELECT 0 AS model, doc FROM stored WHERE NOT is_labelled),
{{predictions}}
SELECT record_id,
    (SELECT count(*) FROM discussion WHERE doc = p.doc)::INT AS comments_used,
    (SELECT coalesce(max(bag_length), 0) FROM bags WHERE doc = p.doc) AS bag_length,
    predicted, score, confidence
FROM predictions AS p
