"""Training-data operators: deduplication, filtering, formatting, mixing and archives of text.

Nothing else in the library imports this subpackage.
"""
