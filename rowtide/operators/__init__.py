"""DataFrame transformations that work with any table spec."""
