"""Text corpus preparation for language-model training: cleaning, mixing, tokenizing and search.

Operators take and return DataFrames; ``jobs`` applies them to the tables in a data directory. The
rest of the library does not depend on this package.
"""
