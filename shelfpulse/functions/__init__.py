"""Column expressions and small scalar helpers. Nothing here reads or shuffles data."""
