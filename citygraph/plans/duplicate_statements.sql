SELECT subject, predicate, object, lang, count(*) AS copies, min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded
FROM kg_statements GROUP BY subject, predicate, object, lang HAVING count(*) > 1
