WITH codes AS (SELECT DISTINCT language FROM language_codes WHERE language IS NOT NULL),
tags AS (
    SELECT lang, count(*) AS rows FROM kg_statements
    WHERE predicate = 'label' AND lang IS NOT NULL AND lang NOT IN (SELECT language FROM codes)
    GROUP BY lang
)
SELECT t.lang, t.rows,
    coalesce((SELECT min(language) FROM codes WHERE lower(language) = lower(t.lang)),
             (SELECT min(language) FROM codes WHERE lower(language) = lower(split_part(t.lang, '-', 1)))) AS near
FROM tags t
