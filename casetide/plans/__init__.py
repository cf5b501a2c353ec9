"""Batch jobs.

Every job takes a Spark session and ``data``, the input locations (see
``casetide.sources.inputs.Inputs``), and returns a DataFrame. Jobs that write output accept an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

``sql/`` contains DuckDB reference queries for the jobs that have an exact expected result.
"""
