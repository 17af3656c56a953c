-- Cities of the extract whose name carries a label tagged exactly with the row's language.
SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS city_id, lang
FROM kg_statements WHERE predicate = 'label' AND lang IS NOT NULL
