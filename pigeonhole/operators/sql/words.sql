-- Needs: texts. Gives: words, one row per word of a text.
words AS (
    SELECT * EXCLUDE (text, pieces), unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(
            lower(regexp_replace(text, '[^\p{L}\p{Nd} \n]', '', 'g')), '[^ \n]+'
        ) AS pieces
        FROM texts
    )
)
