"""Named queries over a directory of recorded tables.

Each query takes ``(spark, data_dir)``, runs one or more jobs end to end with fresh output and
checkpoint directories under ``spark.checkpoint.dir``, and returns their output. Timestamps are
returned as ``timestamp_ntz`` in UTC. Queries that can be expressed in plain SQL are paired with a
DuckDB reference query, and the tests compare the two results.
"""
