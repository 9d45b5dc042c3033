"""Table-agnostic DataFrame transformations.

Column names must be plain identifiers. Names that start with an underscore are reserved for the
operators' temporary columns.
"""
