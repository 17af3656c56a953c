-- needs: load_documents, document_records
WITH v AS (
    SELECT doc_path, exported_at, pos, r ->> 'city_id' AS city_id, r ->> 'city_name' AS city_name,
        r ->> 'language' AS language, CAST(r ->> 'latitude' AS DOUBLE) AS latitude,
        CAST(r ->> 'longitude' AS DOUBLE) AS longitude, r ->> 'country' AS country,
        r ->> 'country_code' AS country_code, r ->> 'admin_region' AS admin_region,
        TRY_CAST(r ->> 'population' AS BIGINT) AS population
    FROM document_records WHERE valid
)
SELECT city_id, city_name, language, latitude, longitude, country, country_code, admin_region, population
FROM (
    SELECT *, row_number() OVER (PARTITION BY language, city_id
                                 ORDER BY exported_at DESC, doc_path DESC, pos DESC) AS rn
    FROM v
) WHERE rn = 1
