"""Operators for preparing language-model training data from document tables.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
a folder of tables.  Nothing else in the library imports this subpackage.
"""
