"""Column-level helpers: hash keys, calendar arithmetic, and text lists."""
