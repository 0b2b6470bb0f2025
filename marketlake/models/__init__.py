"""Models built on the marts: delivery and review risk, seller clustering and demand forecasting."""
