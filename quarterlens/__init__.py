"""quarterlens: Spark-native review of periodic filings and applied statistics.

The library is a set of DataFrame-in, DataFrame-out operators built on Spark SQL,
MLlib and Structured Streaming:

* ``sources``   readers and writers (filing files, XML submissions, run logs, tables)
* ``functions`` column expressions and distribution helpers
* ``operators`` reusable operators (panel review, profiling, statistics, models, text, lineage, series)
* ``plans``     end-to-end jobs that read named tables and return result DataFrames
* ``streaming`` incremental ingest jobs with checkpoints
"""

__version__ = "0.1.0"
