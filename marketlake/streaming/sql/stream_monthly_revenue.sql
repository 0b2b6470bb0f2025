SELECT * FROM months_of_sales
