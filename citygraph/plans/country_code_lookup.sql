-- needs: whitespace, extract_cities
WITH langs AS (SELECT DISTINCT language FROM language_codes WHERE language IS NOT NULL),
bl AS (
    SELECT regexp_extract(subject, '[^/]*$') AS id, lang, max(trim(object, whitespace.w)) AS text
    FROM kg_statements, whitespace
    WHERE predicate = 'label' AND (lang IN (SELECT language FROM langs) OR lang = 'en')
    GROUP BY 1, 2
),
links AS (
    SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS city_id, regexp_extract(object, '[^/]*$') AS eid
    FROM kg_statements WHERE predicate = 'P17'
),
ranked AS (
    SELECT f.language, f.city_id, k.eid,
        row_number() OVER (PARTITION BY f.language, f.city_id
                           ORDER BY (b.lang = f.language) DESC, b.text DESC, k.eid DESC) AS rn
    FROM extract_cities f
    JOIN links k ON k.city_id = f.city_id
    JOIN bl b ON b.id = k.eid AND b.text <> '' AND (b.lang = f.language OR b.lang = 'en')
),
codes AS (
    SELECT regexp_extract(subject, '[^/]*$') AS eid, max(trim(object, whitespace.w)) AS code
    FROM kg_statements, whitespace
    WHERE predicate = 'P297' AND trim(object, whitespace.w) <> ''
    GROUP BY 1
)
SELECT f.language, f.city_id, c.code AS country_code
FROM extract_cities f
LEFT JOIN ranked r ON r.language = f.language AND r.city_id = f.city_id AND r.rn = 1
LEFT JOIN codes c ON c.eid = r.eid
