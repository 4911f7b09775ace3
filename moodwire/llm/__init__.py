"""Operators that turn raw pages and documents into training data for language models.

Each operator reads only the columns it needs, so extra input columns cannot cause name collisions. Null text is
treated as empty, and an empty input produces an empty output. Nothing else in the library depends on this package.
"""
