"""Operators that turn a raw text corpus into training data.

Each module holds one operator; ``jobs`` applies them to whole tables.
Nothing outside this package depends on it.
"""
