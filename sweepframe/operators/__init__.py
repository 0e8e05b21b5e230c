"""DataFrame transformations. They take column names as arguments and are independent of storage paths."""
