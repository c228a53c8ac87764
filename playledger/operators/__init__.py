"""DataFrame transformations. Generic operators are defined here and domain-specific ones in subpackages."""
