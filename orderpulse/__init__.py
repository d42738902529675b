"""orderpulse: continuous order analytics on Spark.

Order lines and order headers arrive in numbered delivery batches. This package
keeps quantity totals over them current: sliding and tumbling time windows,
stream-stream joins of lines to headers, changelogs and upserts of running
totals, views maintained through rounds of inserted and deleted lines, and the
file, text and catalog sources and sinks those jobs read and write.

Everything is expressed with Spark's DataFrame, SQL and Structured Streaming
APIs so that Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
