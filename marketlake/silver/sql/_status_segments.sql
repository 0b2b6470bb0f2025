SELECT * FROM (VALUES
    ('delivered', 'delivered'),
    ('created', 'in_transit'),
    ('approved', 'in_transit'),
    ('processing', 'in_transit'),
    ('invoiced', 'in_transit'),
    ('shipped', 'in_transit'),
    ('canceled', 'excluded'),
    ('unavailable', 'excluded')
) AS statuses (order_status, segment)
