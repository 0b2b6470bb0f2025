SELECT
    party,
    party_id,
    zip_code_prefix,
    avg(geolocation_lat) AS lat,
    avg(geolocation_lng) AS lng,
    count(geolocation_lat) AS point_count
FROM addresses_normalised
LEFT JOIN usable_points ON zip_code_prefix
    = lpad(nullif(regexp_extract(trim(geolocation_zip_code_prefix, ' '), '^([0-9]{1,5})(-|$)', 1), ''), 5, '0')
GROUP BY ALL
