"""Reports and models built on order data."""
