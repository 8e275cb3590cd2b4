"""Queries and batch jobs over the CRM tables, organized by domain.

A *query* takes ``(spark, data_dir)`` and returns a DataFrame. A *job* is named ``run_...``, takes its input paths and
an output directory, and returns a ``JobResult``. Each job also has a query wrapper, which runs it on a data
directory and writes its outputs to the shared working directory.

Each domain's ``sql`` module holds DuckDB reference SQL for its queries; the tests compare the two.
"""
