-- Needs: words. Gives: stems. A word's shape has v for each vowel and c for each consonant.
suffix_rules AS (
    -- The suffixes of steps 2 to 4 of Porter's algorithm, each with its replacement if it has one.
    SELECT step, split_part(rule, '>', 1) AS suffix, split_part(rule, '>', 2) AS replacement
    FROM (VALUES
        (2, 'ational>ate tional>tion enci>ence anci>ance izer>ize iser>ize abli>able alli>al'),
        (2, 'entli>ent eli>e ousli>ous ization>ize isation>ize ation>ate ator>ate alism>al'),
        (2, 'iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble'),
        (3, 'icate>ic ative alize>al alise>al iciti>ic ical>ic ful ness'),
        (4, 'al ance ence er ic able ible ant ement ment ent sion tion'),
        (4, 'ou ism ate iti ous ive ize ise')
    ) AS lists(step, rules), unnest(string_split(rules, ' ')) AS each_rule(rule)
),
cleaned AS (
    SELECT DISTINCT word, regexp_replace(word, '[\p{M}\x{10000}-\x{10FFFF}]', '', 'g') AS w
    FROM words
),
without_plural AS (
    SELECT word, CASE
        WHEN regexp_matches(w, '.(sses|ies)$') THEN left(w, -2)
        WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN left(w, -1)
        ELSE w END AS w
    FROM (
        SELECT word,
            regexp_replace(w, '^(kilo|micro|milli|intra|ultra|mega|nano|pico|pseudo)', '') AS w
        FROM cleaned
    )
),
without_participle AS (
    SELECT word, CASE
        WHEN w LIKE '_%eed' THEN if(left(shape, -3) LIKE '%vc%', left(w, -1), w)
        WHEN rest = w OR rest_shape NOT LIKE '%v%' THEN w
        WHEN regexp_matches(rest, '.(at|bl|iz)$') THEN rest || 'e'
        WHEN rest[-1] = rest[-2] AND rest[-1] NOT IN ('l', 's', 'z') THEN left(rest, -1)
        WHEN regexp_full_match(rest_shape, 'c+vc') AND NOT regexp_matches(rest, '[wxy]$|^y..$')
            THEN rest || 'e'
        ELSE rest END AS w
    FROM (
        SELECT *, {{shape}} AS shape,
            regexp_replace(w, '(ed|ing)$', '') AS rest, left(shape, length(rest)) AS rest_shape
        FROM without_plural
    )
),
after_step_1 AS (
    SELECT word, if(w LIKE '%y' AND left({{shape}}, -1) LIKE '%v%', left(w, -1) || 'i', w) AS w
    FROM without_participle
),
after_step_2 AS (
    SELECT word, {{longest_rule}} AS w
    FROM (SELECT *, {{shape}} AS shape FROM after_step_1)
    LEFT JOIN suffix_rules
        ON step = 2 AND ends_with(w, suffix) AND left(shape, -length(suffix)) LIKE '%vc%'
    GROUP BY word
),
after_step_3 AS (
    SELECT word, {{longest_rule}} AS w
    FROM (SELECT *, {{shape}} AS shape FROM after_step_2)
    LEFT JOIN suffix_rules
        ON step = 3 AND ends_with(w, suffix) AND left(shape, -length(suffix)) LIKE '%vc%'
    GROUP BY word
),
after_step_4 AS (
    SELECT word, {{longest_rule}} AS w
    FROM (SELECT *, {{shape}} AS shape FROM after_step_3)
    LEFT JOIN suffix_rules
        ON step = 4 AND ends_with(w, suffix) AND left(shape, -length(suffix)) LIKE '%vc%vc%'
    GROUP BY word
),
without_final_e AS (
    SELECT word, shape, CASE
        WHEN w NOT LIKE '%e' OR shape NOT LIKE '%vc%' THEN w
        WHEN regexp_full_match(shape, 'c+vcv') AND NOT regexp_matches(w, '[wxy]e$|^y..e$') THEN w
        ELSE left(w, -1) END AS w
    FROM (SELECT *, {{shape}} AS shape FROM after_step_4)
),
stems AS (
    SELECT word, CASE
        WHEN length(cleaned.w) <= 2 THEN cleaned.w
        WHEN done.w LIKE '%ll' AND shape LIKE '%vc%vc%' THEN left(done.w, -1)
        ELSE done.w END AS stem
    FROM cleaned JOIN without_final_e AS done USING (word)
)
