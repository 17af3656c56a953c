-- needs: whitespace
SELECT predicate, count(*) AS rows, count(DISTINCT (subject, object, lang)) AS statements,
    count(DISTINCT subject) AS subjects,
    count(*) FILTER (WHERE trim(object, whitespace.w) = '') AS blank_objects, count(lang) AS tagged
FROM kg_statements, whitespace GROUP BY predicate
