"""Named jobs: each takes ``(spark, data_dir)``, reads the stored tables there and
returns its result as a DataFrame. Jobs that write (snapshots, quarantine
tables, stream outputs) write under a fresh run folder in the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote, read back.

Modules: ``batch`` (relational and windowed batch jobs), ``texts`` (parsing and
quarantine), ``files`` (file and catalog sources and sinks), ``streams``
(Structured Streaming jobs), ``rounds`` (change rounds, views, changelogs and
upserts).
"""
