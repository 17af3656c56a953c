-- needs: whitespace
SELECT subject, predicate, object, lang, min(loaded_at) AS loaded_at
FROM kg_statements, whitespace
WHERE subject IS NOT NULL AND object IS NOT NULL AND trim(subject, whitespace.w) <> ''
    AND NOT coalesce(predicate = 'label' AND lang IS NULL, false)
GROUP BY subject, predicate, object, lang
