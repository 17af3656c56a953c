-- needs: document_records
SELECT doc_path, r ->> 'city_id' AS city_id, r ->> 'city_name' AS city_name, r ->> 'language' AS language,
    CAST(r ->> 'latitude' AS DOUBLE) AS latitude, CAST(r ->> 'longitude' AS DOUBLE) AS longitude,
    r ->> 'country' AS country, r ->> 'country_code' AS country_code, r ->> 'admin_region' AS admin_region,
    TRY_CAST(r ->> 'population' AS BIGINT) AS population
FROM document_records WHERE valid
