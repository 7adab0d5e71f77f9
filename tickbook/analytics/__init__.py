"""DataFrame transformations that compute statistics over the stored tables."""
