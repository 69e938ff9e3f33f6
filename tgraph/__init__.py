"""tgraph: temporal triangle counting and WCC community detection on Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions: interval algebra, WCC formulas, hashing.
* ``sources``   - loaders and sinks: temporal edges, static edges, raw edge text, titles.
* ``operators`` - graph operators: triangle enumeration, vertex measures, communities, reports.
* ``plans``     - complete jobs over a folder of Parquet tables, one function per job.
* ``streaming`` - incremental maintenance from an edge feed with Structured Streaming.
"""

__version__ = "0.1.0"
