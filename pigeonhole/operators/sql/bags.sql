-- Needs: texts with the columns of issue_texts. Gives: bags, one row per kind, doc and term.
{{words}},
{{stems}},
{{frames}},
repeated AS (
    SELECT kind, doc, longest, item,
        lead(item) OVER text AS item_2, lead(item, 2) OVER text AS item_3
    FROM (
        SELECT *, if(is_stemmed, stem, word) AS item, unnest(range(weight)) AS copy
        FROM words JOIN stems USING (word)
    )
    WINDOW text AS (PARTITION BY kind, doc, field ORDER BY place, copy)
),
tokens AS (
    SELECT kind, doc, 1 AS times,
        unnest([item, item || ' ' || item_2, item || ' ' || item_2 || ' ' || item_3][1:longest])
            AS term
    FROM repeated
    UNION ALL
    SELECT kind, doc, 5, token FROM frames WHERE has_frames
    UNION ALL
    SELECT kind, doc, 5, 'internal.has.stack.trace' FROM frames
    WHERE has_frames AND frame_position = 1
),
bags AS (
    SELECT kind, doc, term, sum(times)::BIGINT AS occurrences,
        (sum(sum(times)) OVER (PARTITION BY kind, doc))::BIGINT AS bag_length
    FROM tokens WHERE term IS NOT NULL
    GROUP BY kind, doc, term
)
