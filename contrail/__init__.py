"""contrail: Spark-native analytics for airline customer feedback.

The package turns raw feedback tables (tweets, crowd judgments, stored
predictions, uploaded tab-separated result files) into the summaries,
stored result tables and chart datasets that an analytics team publishes.

Layout:

* ``functions``  column expressions (cleaning, parsing, formatting)
* ``sources``    readers and writers (Parquet tables, uploaded TSV files, stores)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a folder of tables and run one task
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
