"""Column-level helpers: epoch-aligned time arithmetic and null-safe ratios."""
