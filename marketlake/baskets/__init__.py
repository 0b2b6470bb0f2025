"""Market basket analysis. A basket is the set of lines with the same order id, regardless of order status."""
