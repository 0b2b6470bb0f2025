SELECT DISTINCT
    product_id,
    coalesce(p.product_category_name, 'unknown') AS product_category_name,
    product_category_name_english,
    p.product_category_name IS NULL AS is_null_product_category_name,
    product_weight_g IS NULL AS is_null_product_weight_g,
    product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL AS is_missing_dimensions,
    product_length_cm::DOUBLE * product_height_cm * product_width_cm / 6000 AS volumetric_weight_kg
FROM products AS p
LEFT JOIN category_translation AS t ON t.product_category_name = coalesce(p.product_category_name, 'unknown')
