"""Operators that prepare text and vectors for language-model training, as Spark jobs.

Each module holds one operator with a general interface and the whole-table job
built on it. Nothing else in the library imports this subpackage.
"""
