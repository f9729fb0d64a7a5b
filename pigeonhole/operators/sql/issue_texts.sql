-- The three texts of each row of docs. One kind of bag is made for each value of kind.
    SELECT 'full' AS kind, doc, true AS has_frames, unnest([
        {field: 'description', text: description, weight: 1, is_stemmed: true, longest: 2},
        {field: 'summary', text: summary, weight: 2, is_stemmed: true, longest: 2},
        {field: 'reporter', text: replace(login, ' ', '_'),
            weight: 5, is_stemmed: false, longest: 1}
    ], recursive := true)
    FROM docs
