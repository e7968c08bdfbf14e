"""Operators for preparing text and embedding corpora for model training.

Nothing else in the library imports this package.
"""
