"""Operators for preparing language-model training data, as Spark DataFrame functions.

Column names that start with an underscore are reserved for intermediate results.
Python workers run parts of most operators, so they must be able to import this package.
"""
