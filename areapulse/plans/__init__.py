"""Batch jobs and reports.

Each has two entry points. The core function takes DataFrames, plus a warehouse if it writes
output. Its ``run_`` wrapper takes ``(spark, data_dir)``, reads the inputs from that directory and, if
the job writes output, uses a new warehouse in the shared scratch directory.

Each ``*_sql`` module reimplements the corresponding module's results in DuckDB SQL as an independent check.
"""
