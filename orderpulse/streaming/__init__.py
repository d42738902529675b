"""Structured Streaming jobs over order-line and order-header files.

Job builders return streaming DataFrames or started queries; ``replay`` feeds
staged delivery batches into watched folders one batch per micro-batch, which
is how the jobs are backfilled and checked.
"""
