"""Column-level building blocks: expressions and aggregate helpers."""
