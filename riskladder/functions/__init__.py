"""Column-level helpers: SQL expressions, deterministic random numbers and Arrow conversions."""
