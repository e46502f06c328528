"""Batch jobs: read input locations, run operators, write labelled tables.

Every job has a ``run_*`` entry point taking the input location, the output
folder and its parameters, and returning the main result read back from the
written table. The functions named after a job take ``(spark, data_dir)``
instead: they read the feed from a data folder (one Parquet dataset per feed)
and write under a fresh folder below ``spark.checkpoint.dir``.
"""
