SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value) FROM wide_rows
