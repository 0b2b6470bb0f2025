WITH centres AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS y, radians(avg(geolocation_lng)) AS x
    FROM usable_points
    GROUP BY zip
)
SELECT
    seller_state,
    customer_state,
    count(*) AS shipment_count,
    avg(2 * 6371 * asin(sqrt(sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2)))
        AS avg_distance_km,
    avg(actual_delivery_days) AS avg_delivery_days
FROM (SELECT DISTINCT order_id, seller_id FROM silver_order_items)
JOIN delivered_orders USING (order_id)
JOIN distinct_sellers USING (seller_id)
JOIN distinct_customers USING (customer_id)
LEFT JOIN centres AS a ON a.zip = seller_zip_code_prefix
LEFT JOIN centres AS b ON b.zip = customer_zip_code_prefix
GROUP BY seller_state, customer_state
