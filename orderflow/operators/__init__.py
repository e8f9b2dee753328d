"""Data models (orders, lines, catalog, fact) and the relational operators they are built on.

Each cleaning rule is defined once, in this package. Batch, incremental and streaming jobs all call
these functions, which keeps their logic consistent.
"""
