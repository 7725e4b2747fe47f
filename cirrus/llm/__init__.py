"""Operators that prepare text for training language models.

Column names that begin with an underscore belong to the operators: an input column with such a name may be
replaced or left out. All other names are safe.
"""
