-- needs: whitespace, city_entities, population_values, population_lookup
WITH named AS (
    SELECT lower(trim(s.object, whitespace.w)) AS name, p.city_id, p.population,
        coalesce(list_sort(list(DISTINCT s.lang) FILTER (s.lang IS NOT NULL)), []) AS langs
    FROM kg_statements s, whitespace, population_lookup p
    WHERE s.predicate = 'label' AND p.city_id = regexp_extract(s.subject, '[^/]*$')
    GROUP BY ALL
)
SELECT name, city_id, langs, population,
    row_number() OVER (PARTITION BY name ORDER BY population DESC NULLS LAST, city_id) AS rank
FROM named WHERE name != ''
