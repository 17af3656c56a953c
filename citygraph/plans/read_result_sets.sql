SELECT ord, language,
    regexp_replace(city, '\r\n?', chr(10), 'g') AS city,
    regexp_replace(label, '\r\n?', chr(10), 'g') AS label,
    regexp_replace(lat, '\r\n?', chr(10), 'g') AS lat,
    regexp_replace(lon, '\r\n?', chr(10), 'g') AS lon
FROM core_rows
