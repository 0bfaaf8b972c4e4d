"""Analytics reports implemented as DataFrame transformations."""
