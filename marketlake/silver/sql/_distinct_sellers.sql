SELECT DISTINCT * FROM sellers
