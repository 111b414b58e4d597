"""Operators that prepare text documents for training language models.

Functions on one document take and return columns, so they never clash with the
columns of a table. Functions on a whole table take the names of the columns they
read. None of them looks at more than the columns it is given.
"""
