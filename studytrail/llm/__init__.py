"""Prepare text corpora for language model training: extraction, filtering, dedup and mixing.

Operators take and return DataFrames; `queries` applies each one to a directory of tables.
Nothing else in the library depends on this package.
"""
