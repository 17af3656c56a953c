-- needs: admin_ancestry, extract_cities
-- Per region and language: gazetteer cities below the region at any depth and those with a region name.
SELECT a.ancestor_id AS region_id, e.language, count(*) AS cities,
    count(*) FILTER (WHERE e.admin_region IS NOT NULL) AS named_cities,
    count(*) FILTER (WHERE e.admin_region IS NOT NULL) / count(*) AS share
FROM admin_ancestry a JOIN extract_cities e ON e.city_id = a.entity_id
GROUP BY a.ancestor_id, e.language
