"""DataFrame transformations.

Operators support both streaming and batch DataFrames unless documented otherwise.
"""
