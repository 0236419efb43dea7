"""Operators that prepare a text corpus for language-model training.

See the README in this directory for details. Nothing else in the library imports this package.
"""
