"""Operators that turn crawled pages and documents into training text for language models.

This subpackage uses the library's runtime helpers; nothing else in the library depends on it.
Each operator explicitly selects its input columns and defines its own output columns, so extra input
columns never affect the result or cause name collisions.
"""
