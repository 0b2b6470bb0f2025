"""Marketing mart: satisfaction, sales, category and customer reports for delivered orders.

Most reports exist at two grains. The *weighted* reports reflect the join fan-out of the wide table,
which has one row per combination of an order's lines, payments and reviews, so an order paid with
three vouchers counts three times. The *safe* reports count each order, line and review once.
"""
