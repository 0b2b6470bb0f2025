SELECT * EXCLUDE (nb_items) FROM months_of_sales
