-- Every element of the cities array of each whole-JSON body, with its place in the array and
-- whether it is a valid record (required fields present and non-null, every value of its type).
WITH parsed AS (
    SELECT doc_path, language, exported_at, CAST(json_extract(body, '$.cities') AS JSON[]) AS arr
    FROM city_documents
    WHERE json_valid(body) AND json_type(body, '$.cities') = 'ARRAY'
),
flat AS (
    SELECT doc_path, exported_at, pos, arr[pos + 1] AS r
    FROM (SELECT doc_path, exported_at, arr, unnest(range(len(arr))) AS pos FROM parsed)
)
SELECT doc_path, exported_at, pos, r,
    coalesce(json_type(r) = 'OBJECT'
    AND json_type(r, '$.city_id') = 'VARCHAR' AND json_type(r, '$.city_name') = 'VARCHAR'
    AND json_type(r, '$.language') = 'VARCHAR'
    AND json_type(r, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(r, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(r, '$.country'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(r, '$.country_code'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(r, '$.admin_region'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(r, '$.population'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT'), false) AS valid
FROM flat
