SELECT predicate, date_trunc('hour', loaded_at) AS hour, count(*) AS rows, count(DISTINCT subject) AS subjects
FROM kg_statements GROUP BY 1, 2
