WITH texts AS (
    SELECT 'custom' AS kind, record_id AS doc, true AS has_frames, unnest([
        {field: 'summary', text: summary, weight: 3, is_stemmed: true, longest: 3},
        {field: 'description', text: description, weight: 1, is_stemmed: false, longest: 1},
        {field: 'type', text: type_name, weight: 2, is_stemmed: false, longest: 2}
    ], recursive := true)
    FROM (SELECT *, coalesce(issue_type.name, 'NoType') AS type_name FROM issues)
),
{{bags}}
SELECT doc AS record_id, term, occurrences, bag_length FROM bags
