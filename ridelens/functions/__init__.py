"""Column expressions: parsing, flags, calendar features and geometry.

Every helper returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python per row.
"""
