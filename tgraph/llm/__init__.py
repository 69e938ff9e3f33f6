"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function that takes DataFrames and returns a DataFrame, and
below it the job that applies the operator to a folder of Parquet tables. Per-row work runs in
Arrow batches inside Spark tasks; grouping, joining and ordering are Spark's. The executors
import this package, so ship it with ``--py-files`` or install it on the cluster.
"""
