"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

The operators take DataFrames and column names; `jobs` applies them to a directory of tables.
The rest of the library does not depend on this subpackage.
"""
