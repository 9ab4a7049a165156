"""Job entry points that run against a data directory.

A job takes a session and the directory containing the tables (see :mod:`planlens.sources.tables`)
and returns a DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The logic lives in the other packages, as DataFrame
transformations.
"""
