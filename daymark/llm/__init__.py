"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames; ``queries`` applies each one to a data directory.
Nothing else in the library depends on this package.
"""
