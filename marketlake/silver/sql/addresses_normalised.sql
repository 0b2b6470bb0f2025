WITH parties (party, party_id, zip, names) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix, [customer_city, customer_state] FROM distinct_customers
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix, [seller_city, seller_state] FROM distinct_sellers
),
unaccented AS (
    SELECT *, [
        trim(array_to_string([
            CASE WHEN unicode(letter) BETWEEN 192 AND 255 THEN strip_accents(letter) ELSE letter END
            FOR letter IN string_split(regexp_replace(name, '[\x{300}-\x{36F}]', '', 'g'), '')
        ], ''), ' ')
        FOR name IN names
    ] AS plain
    FROM parties
)
SELECT
    party,
    party_id,
    lpad(nullif(regexp_extract(trim(zip, ' '), '^([0-9]{1,5})(-|$)', 1), ''), 5, '0') AS zip_code_prefix,
    plain[1] AS city,
    plain[2] AS state
FROM unaccented
