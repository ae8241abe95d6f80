"""A PySpark warehouse that builds monthly marts from CSV extracts of short-stay rental markets."""

__version__ = "0.2.0"
