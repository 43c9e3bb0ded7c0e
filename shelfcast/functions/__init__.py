"""Column expressions: each function builds a ``Column`` and runs nothing."""
