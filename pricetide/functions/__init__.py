"""Column expressions: field parsers, index arithmetic and text helpers."""
