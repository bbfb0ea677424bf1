"""Column expressions: parsers, code mappings, exact arithmetic and text templates."""
