"""Relational operators over typed survey tables.

All operators are functions from DataFrames to a DataFrame and build lazy
plans; none of them collects rows.
"""
