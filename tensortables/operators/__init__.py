"""Array operations that span rows. Each takes DataFrames and returns a DataFrame.

Unless an operator states that it ignores duplicates, it expects unique keys, as returned by the
functions in ``tensortables.sources``.
"""
