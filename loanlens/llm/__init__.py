"""Operators that turn a crawled text corpus into training data.

Each module holds one operator; ``jobs`` applies them to whole tables.  All of
them take and return DataFrames and tolerate extra columns, nulls and repeated
rows as their docstrings say.
"""
