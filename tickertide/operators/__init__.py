"""DataFrame transformations that reference no tables by name and chain with ``transform``."""
