"""Domain-independent DataFrame operators that take column names as arguments.

Missing values are represented as null. Apply ``replace_nan_with_null`` first to data not loaded through ``sources``.
"""
