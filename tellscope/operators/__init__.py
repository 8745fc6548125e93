"""DataFrame transformations that do not read input paths or write outputs."""
