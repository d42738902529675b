"""Relational operators over order lines and headers.

Each operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst can prune columns, push filters into scans,
combine aggregation map-side and pick the join strategy. Most work on
streaming DataFrames too.
"""
