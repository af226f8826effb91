"""Relational operators, table layout and loading, data-quality checks and exact statistics."""
