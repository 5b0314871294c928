"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query applies operators or a job to the directory's tables. Queries that write tables use a new
directory under ``spark.checkpoint.dir``; call the job directly to choose a permanent location.

Queries that can be expressed in SQL have a matching ``..._SQL`` constant: a DuckDB reference
implementation written for clarity rather than speed. The tests compare the two results.
"""
