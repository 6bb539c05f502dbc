"""Operators that prepare text corpora for language model training.

This subpackage is optional: it uses the library's shared helpers, and nothing else depends on it.
"""
